"""Reference SQL (DuckDB dialect) for the training-log jobs, used to test them."""

LOSS_HISTORY_SQL = """
SELECT run_id, model, epoch, loss, val_loss FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn
  FROM training_epochs) WHERE rn = 1
"""

BEST_EPOCH_PER_RUN_SQL = f"""
WITH h AS ({LOSS_HISTORY_SQL}),
fin AS (SELECT *, val_loss IS NOT NULL AND NOT isnan(val_loss) AND NOT isinf(val_loss) AS ok FROM h)
SELECT run_id, min(model) AS model, count(*) AS n_epochs, max(epoch) AS last_epoch,
       arg_min(epoch, (val_loss, epoch)) FILTER (WHERE ok) AS best_epoch,
       min(val_loss) FILTER (WHERE ok) AS best_val_loss
FROM fin GROUP BY run_id
"""

DIVERGED_RUNS_SQL = f"""
WITH h AS ({LOSS_HISTORY_SQL}),
bad AS (SELECT run_id, min(epoch) AS first_bad_epoch FROM h WHERE isnan(loss) OR isinf(loss) GROUP BY run_id)
SELECT b.run_id, (SELECT min(model) FROM h WHERE h.run_id = b.run_id) AS model, b.first_bad_epoch,
       (SELECT arg_max(loss, epoch) FROM h
         WHERE h.run_id = b.run_id AND h.epoch < b.first_bad_epoch
           AND NOT isnan(h.loss) AND NOT isinf(h.loss)) AS last_finite_loss
FROM bad b
"""

MODEL_SUMMARY_SQL = """
SELECT model, layer_index, min(layer_name) AS layer_name, min(layer_type) AS layer_type,
       count(*) AS n_tensors, sum(list_reduce(list_prepend(1, shape), lambda a, b: a * b)) AS n_params
FROM model_layers GROUP BY model, layer_index
"""
