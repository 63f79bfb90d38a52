"""Alphabet and markers shared by every job.

The recognisers emit 30 classes per frame: the 29 symbols below (ids 0-28, in
this order) and the CTC blank, id 29.
"""

# The 29 output symbols in class-id order: A-Z, hyphen, apostrophe, space.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ-' "
BLANK = len(ALPHABET)  # 29
N_CLASSES = BLANK + 1  # 30

# The 26 letters used by the letter-only confusion report and F1 comparison.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Label marker annotators use for words they could not read (exact, case-sensitive).
UNREADABLE = "UNREADABLE"

# Missing-value markers of the common CSV reader; an identity equal to one of
# these (case-sensitive, untrimmed) reads as null.
MISSING_MARKERS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "None", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN",
)

# The shorter marker list the cleaning job treats as a missing label.
CLEANING_MISSING_MARKERS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "<NA>", "None", "#N/A",
)

# Target geometry of the recognisers' input and CTC settings.
CANVAS_HEIGHT = 64
CANVAS_WIDTH = 256
N_FRAMES = 64
LOSS_FIRST_FRAME = 2  # the loss skips the first two frames
MAX_LABEL_LEN = 24
INPUT_LEN = N_FRAMES - LOSS_FIRST_FRAME  # 62

MODELS = ("crnn", "cnn", "rnn")
