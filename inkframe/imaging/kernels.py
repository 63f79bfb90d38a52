"""Per-image NumPy kernels on ``height x width`` uint8 arrays.

These run inside Arrow batches on the executors (see
:mod:`inkframe.operators.images`); each is a pure function of one image.
"""

from __future__ import annotations

import numpy as np

from inkframe.alphabet import CANVAS_HEIGHT, CANVAS_WIDTH

INK = 255
FIXED_CUT = 120
FIXED_HIGH = 254  # the fixed cut writes 254, not 255, above it
DILATE_SIZE = 18


def otsu_threshold(img: np.ndarray) -> int:
    """The t in 0..255 maximising between-class variance of ``<= t`` vs ``> t``; lowest on ties."""
    hist = np.bincount(img.ravel(), minlength=256).astype(np.float64)
    levels = np.arange(256, dtype=np.float64)
    n0 = np.cumsum(hist)
    s0 = np.cumsum(hist * levels)
    total_n, total_s = n0[-1], s0[-1]
    n1, s1 = total_n - n0, total_s - s0
    with np.errstate(divide="ignore", invalid="ignore"):
        # w0 * w1 * (m0 - m1)^2, scaled by total_n^2: (s0 n1 - s1 n0)^2 / (n0 n1).
        score = (s0 * n1 - s1 * n0) ** 2 / (n0 * n1)
    score[(n0 == 0) | (n1 == 0)] = 0.0
    return int(np.argmax(score))


def otsu_binarize(img: np.ndarray) -> tuple[int, np.ndarray]:
    """Threshold and the image with pixels ``<= t`` as ink (255) on black (0)."""
    t = otsu_threshold(img)
    return t, np.where(img <= t, INK, 0).astype(np.uint8)


def fixed_binarize(img: np.ndarray, cut: int = FIXED_CUT) -> np.ndarray:
    return np.where(img <= cut, 0, FIXED_HIGH).astype(np.uint8)


def fit_canvas(img: np.ndarray, height: int = CANVAS_HEIGHT, width: int = CANVAS_WIDTH) -> np.ndarray:
    """Crop or zero-pad from the top-left corner to ``height x width``."""
    out = np.zeros((height, width), dtype=np.uint8)
    h, w = min(height, img.shape[0]), min(width, img.shape[1])
    out[:h, :w] = img[:h, :w]
    return out


def rotate_clockwise(img: np.ndarray) -> np.ndarray:
    """A quarter turn clockwise: ``out[r][c] = img[h - 1 - c][r]``."""
    return np.ascontiguousarray(np.rot90(img, k=-1))


def resize_bilinear(img: np.ndarray, height: int = CANVAS_HEIGHT, width: int = CANVAS_WIDTH) -> np.ndarray:
    """Stretch to ``height x width`` with half-pixel-centred bilinear interpolation."""
    h, w = img.shape
    ys = np.clip((np.arange(height) + 0.5) * h / height - 0.5, 0, h - 1)
    xs = np.clip((np.arange(width) + 0.5) * w / width - 0.5, 0, w - 1)
    y0 = np.floor(ys).astype(np.int64)
    x0 = np.floor(xs).astype(np.int64)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    fy, fx = (ys - y0)[:, None], (xs - x0)[None, :]
    src = img.astype(np.float64)
    top = src[y0][:, x0] * (1 - fx) + src[y0][:, x1] * fx
    bottom = src[y1][:, x0] * (1 - fx) + src[y1][:, x1] * fx
    return np.clip(np.floor(top * (1 - fy) + bottom * fy + 0.5), 0, 255).astype(np.uint8)


def max_filter(img: np.ndarray, size: int = DILATE_SIZE) -> np.ndarray:
    """Maximum over offsets ``-size//2 .. size - size//2 - 1`` in both axes, ignoring the outside."""
    before, after = size // 2, size - size // 2 - 1
    out = img
    for axis in (0, 1):
        pad = [(0, 0), (0, 0)]
        pad[axis] = (before, after)
        padded = np.pad(out, pad, constant_values=0)
        windows = np.lib.stride_tricks.sliding_window_view(padded, size, axis=axis)
        out = windows.max(axis=-1)
    return out.astype(np.uint8)


def _label_runs(mask: np.ndarray, diagonal: bool) -> np.ndarray:
    """Connected components of ``mask`` (8-connected with ``diagonal``, else 4); 0 is outside."""
    h, w = mask.shape
    parent: list[int] = [0]

    def find(a: int) -> int:
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    labels = np.zeros((h, w), dtype=np.int64)
    prev_runs: list[tuple[int, int, int]] = []
    reach = 1 if diagonal else 0
    for r in range(h):
        row = mask[r].astype(np.int8)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], row, [0]))))
        runs = []
        j = 0
        for start, stop in zip(edges[0::2], edges[1::2]):
            label = len(parent)
            parent.append(label)
            # Runs of the row above that touch [start - reach, stop + reach).
            while j < len(prev_runs) and prev_runs[j][1] + reach <= start:
                j += 1
            k = j
            while k < len(prev_runs) and prev_runs[k][0] < stop + reach:
                ra, rb = find(prev_runs[k][2]), find(label)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
                k += 1
            runs.append((int(start), int(stop), label))
            labels[r, start:stop] = label
        prev_runs = runs
    roots = np.array([find(i) for i in range(len(parent))], dtype=np.int64)
    return roots[labels]


def ink_regions(binary: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Bounding boxes ``(x, y, w, h)`` of 8-connected ink blobs not lying inside another blob's hole.

    A blob is outermost when it touches the image edge or borders (4-adjacent)
    background that is 4-connected to the edge.
    """
    ink = binary == INK
    if not ink.any():
        return []
    blobs = _label_runs(ink, diagonal=True)
    background = _label_runs(~ink, diagonal=False)
    edge_bg = np.unique(np.concatenate([background[0], background[-1], background[:, 0], background[:, -1]]))
    outer_bg = np.isin(background, edge_bg[edge_bg > 0])
    near_outer = np.zeros_like(ink)
    near_outer[1:] |= outer_bg[:-1]
    near_outer[:-1] |= outer_bg[1:]
    near_outer[:, 1:] |= outer_bg[:, :-1]
    near_outer[:, :-1] |= outer_bg[:, 1:]
    on_edge = np.zeros_like(ink)
    on_edge[[0, -1], :] = True
    on_edge[:, [0, -1]] = True
    outer = np.unique(blobs[ink & (near_outer | on_edge)])
    boxes = []
    ys, xs = np.nonzero(ink)
    ids = blobs[ys, xs]
    for label in outer:
        sel = ids == label
        y, x = ys[sel], xs[sel]
        boxes.append((int(x.min()), int(y.min()), int(x.max() - x.min() + 1), int(y.max() - y.min() + 1)))
    return boxes
