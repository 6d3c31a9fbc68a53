"""Scale-invariant keypoints of one grey image (Lowe, IJCV 2004), in NumPy.

This is the per-image helper that ``visbag.operators.keypoints`` runs inside
``mapInArrow`` tasks; Spark distributes the images, this module handles one.

Steps, with Lowe's settings:

1. double the image and blur it to sigma 1.6 (the input is taken to carry
   a blur of 0.5); build octaves of 3 scales each;
2. keep difference-of-Gaussian extrema over their 26 neighbours, refined by
   a quadratic fit; reject contrast below 0.03 and principal-curvature
   ratios above 10;
3. a 36-bin gradient-orientation histogram around each point; every peak
   within 80% of the highest gives a keypoint;
4. a 4 x 4 x 8 histogram of gradients around it, normalised, clamped at 0.2,
   normalised again and quantised as ``min(255, floor(512 v))``.

Keypoints are returned in the image's own pixel coordinates, sorted by
(y, x, scale, orientation), so that their numbering does not depend on how
the work was partitioned.
"""

from __future__ import annotations

import math

import numpy as np

SIGMA = 1.6
SCALES = 3
CONTRAST = 0.03
EDGE_RATIO = 10.0
ORI_BINS = 36
BEFORE, AFTER = np.arange(-1, ORI_BINS - 1), np.arange(1, ORI_BINS + 1) % ORI_BINS  # neighbours of each bin
ORI_PEAK = 0.8
DESC_WIDTH = 4
DESC_BINS = 8
DESC_CLAMP = 0.2
MIN_OCTAVE_SIZE = 8


def _kernel(sigma: float) -> np.ndarray:
    radius = max(1, int(math.ceil(3.0 * sigma)))
    x = np.arange(-radius, radius + 1, dtype=np.float64)
    k = np.exp(-(x * x) / (2.0 * sigma * sigma))
    return k / k.sum()


def blur(img: np.ndarray, sigma: float) -> np.ndarray:
    """Separable Gaussian blur with mirrored borders."""
    k = _kernel(sigma)
    r = len(k) // 2
    h, w = img.shape
    pad = np.pad(img, ((0, 0), (r, r)), mode="reflect") if w > r else np.pad(img, ((0, 0), (r, r)), mode="edge")
    rows = np.zeros_like(img)
    for i, kv in enumerate(k):
        rows += kv * pad[:, i : i + w]
    pad = np.pad(rows, ((r, r), (0, 0)), mode="reflect") if h > r else np.pad(rows, ((r, r), (0, 0)), mode="edge")
    out = np.zeros_like(img)
    for i, kv in enumerate(k):
        out += kv * pad[i : i + h, :]
    return out


def _upsample(img: np.ndarray) -> np.ndarray:
    """Bilinear doubling."""
    h, w = img.shape
    ys = (np.arange(2 * h) + 0.5) / 2.0 - 0.5
    xs = (np.arange(2 * w) + 0.5) / 2.0 - 0.5
    ys = np.clip(ys, 0, h - 1)
    xs = np.clip(xs, 0, w - 1)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    fy = (ys - y0)[:, None]
    fx = (xs - x0)[None, :]
    top = img[y0][:, x0] * (1 - fx) + img[y0][:, x1] * fx
    bot = img[y1][:, x0] * (1 - fx) + img[y1][:, x1] * fx
    return top * (1 - fy) + bot * fy


def _pyramid(img: np.ndarray):
    base = _upsample(img.astype(np.float64))
    base = blur(base, math.sqrt(SIGMA**2 - (2 * 0.5) ** 2))
    n_oct = max(1, int(math.floor(math.log2(min(base.shape) / MIN_OCTAVE_SIZE))) + 1)
    k = 2.0 ** (1.0 / SCALES)
    sigmas = [SIGMA]
    for i in range(1, SCALES + 3):
        prev = SIGMA * k ** (i - 1)
        sigmas.append(math.sqrt((prev * k) ** 2 - prev**2))
    gauss, dogs = [], []
    cur = base
    for o in range(n_oct):
        if min(cur.shape) < MIN_OCTAVE_SIZE:
            break
        layers = [cur]
        for i in range(1, SCALES + 3):
            layers.append(blur(layers[-1], sigmas[i]))
        g = np.stack(layers)
        gauss.append(g)
        dogs.append(g[1:] - g[:-1])
        cur = g[SCALES][::2, ::2]
    return gauss, dogs


def _of_blocks(pick: np.ufunc, x: np.ndarray) -> np.ndarray:
    """The highest or lowest value of each 3 x 3 x 3 block, one axis after the other."""
    x = pick(pick(x[:-2], x[1:-1]), x[2:])
    x = pick(pick(x[:, :-2], x[:, 1:-1]), x[:, 2:])
    return pick(pick(x[:, :, :-2], x[:, :, 1:-1]), x[:, :, 2:])


def _extrema(dog: np.ndarray) -> np.ndarray:
    """(layer, y, x) of 26-neighbour extrema in the middle layers, away from borders."""
    s, h, w = dog.shape
    if h < 3 or w < 3:
        return np.zeros((0, 3), dtype=int)
    c = dog[1:-1, 1:-1, 1:-1]
    thresh = 0.5 * CONTRAST / SCALES
    is_max = (c > thresh) & (c == _of_blocks(np.maximum, dog))
    is_min = (c < -thresh) & (c == _of_blocks(np.minimum, dog))
    z, y, x = np.nonzero(is_max | is_min)
    return np.stack([z + 1, y + 1, x + 1], axis=1)


def _refine(dog: np.ndarray, pts: np.ndarray):
    """One quadratic fit per point: offset, refined contrast and the edge test."""
    if len(pts) == 0:
        return pts, np.zeros((0, 3)), np.zeros(0)
    z, y, x = pts[:, 0], pts[:, 1], pts[:, 2]

    def d(dz: int, dy: int, dx: int) -> np.ndarray:
        return dog[z + dz, y + dy, x + dx]

    v = d(0, 0, 0)
    g = np.stack([(d(0, 0, 1) - d(0, 0, -1)) / 2, (d(0, 1, 0) - d(0, -1, 0)) / 2, (d(1, 0, 0) - d(-1, 0, 0)) / 2], 1)
    dxx = d(0, 0, 1) + d(0, 0, -1) - 2 * v
    dyy = d(0, 1, 0) + d(0, -1, 0) - 2 * v
    dss = d(1, 0, 0) + d(-1, 0, 0) - 2 * v
    dxy = (d(0, 1, 1) - d(0, 1, -1) - d(0, -1, 1) + d(0, -1, -1)) / 4
    dxs = (d(1, 0, 1) - d(1, 0, -1) - d(-1, 0, 1) + d(-1, 0, -1)) / 4
    dys = (d(1, 1, 0) - d(1, -1, 0) - d(-1, 1, 0) + d(-1, -1, 0)) / 4
    hess = np.stack(
        [np.stack([dxx, dxy, dxs], 1), np.stack([dxy, dyy, dys], 1), np.stack([dxs, dys, dss], 1)], 1
    )
    det3 = np.linalg.det(hess)
    ok = np.abs(det3) > 1e-12
    off = np.zeros_like(g)
    off[ok] = -np.linalg.solve(hess[ok], g[ok][:, :, None])[:, :, 0]
    contrast = v + 0.5 * (g * off).sum(1)
    tr = dxx + dyy
    det2 = dxx * dyy - dxy * dxy
    edge_ok = (det2 > 0) & (tr * tr * EDGE_RATIO < (EDGE_RATIO + 1) ** 2 * det2)
    keep = ok & (np.abs(off).max(1) <= 0.5) & (np.abs(contrast) >= CONTRAST / SCALES) & edge_ok
    return pts[keep], off[keep], contrast[keep]


def _gradients(img: np.ndarray):
    gy = np.zeros_like(img)
    gx = np.zeros_like(img)
    gx[:, 1:-1] = img[:, 2:] - img[:, :-2]
    gy[1:-1, :] = img[2:, :] - img[:-2, :]
    return np.hypot(gx, gy), np.arctan2(gy, gx)


def _orientations(mag, ang, y: float, x: float, sigma: float) -> list[float]:
    h, w = mag.shape
    s = 1.5 * sigma
    r = int(round(3 * s))
    yi, xi = int(round(y)), int(round(x))
    y0, y1 = max(1, yi - r), min(h - 2, yi + r)
    x0, x1 = max(1, xi - r), min(w - 2, xi + r)
    if y0 > y1 or x0 > x1:
        return []
    yy, xx = np.ogrid[y0 : y1 + 1, x0 : x1 + 1]
    wgt = np.exp(-((yy - y) ** 2 + (xx - x) ** 2) / (2 * s * s)) * mag[y0 : y1 + 1, x0 : x1 + 1]
    bins = np.floor((ang[y0 : y1 + 1, x0 : x1 + 1] + np.pi) * ORI_BINS / (2 * np.pi)).astype(int) % ORI_BINS
    hist = np.bincount(bins.ravel(), weights=wgt.ravel(), minlength=ORI_BINS)
    hist = (hist[BEFORE] + 4 * hist + hist[AFTER]) / 6.0
    peak = hist.max()
    if peak <= 0:
        return []
    out = []
    left, right = hist[BEFORE], hist[AFTER]
    for b in np.nonzero((hist >= ORI_PEAK * peak) & (hist > left) & (hist > right))[0]:
        denom = left[b] - 2 * hist[b] + right[b]
        shift = 0.5 * (left[b] - right[b]) / denom if denom != 0 else 0.0
        theta = (b + 0.5 + shift) * 2 * np.pi / ORI_BINS - np.pi
        theta = (theta + np.pi) % (2 * np.pi) - np.pi
        out.append(float(theta))
    return out


def _descriptor(mag, ang, y: float, x: float, sigma: float, theta: float) -> np.ndarray:
    h, w = mag.shape
    hist_w = 3.0 * sigma
    radius = int(round(hist_w * math.sqrt(2) * (DESC_WIDTH + 1) * 0.5))
    yi, xi = int(round(y)), int(round(x))
    y0, y1 = max(1, yi - radius), min(h - 2, yi + radius)
    x0, x1 = max(1, xi - radius), min(w - 2, xi + radius)
    desc = np.zeros((DESC_WIDTH + 2, DESC_WIDTH + 2, DESC_BINS + 2))
    if y0 <= y1 and x0 <= x1:
        yy, xx = np.ogrid[y0 : y1 + 1, x0 : x1 + 1]
        dy, dx = yy - y, xx - x
        cos_t, sin_t = math.cos(theta), math.sin(theta)
        rx = (cos_t * dx + sin_t * dy) / hist_w
        ry = (-sin_t * dx + cos_t * dy) / hist_w
        rbin = ry + DESC_WIDTH / 2 - 0.5
        cbin = rx + DESC_WIDTH / 2 - 0.5
        inside = (rbin > -1) & (rbin < DESC_WIDTH) & (cbin > -1) & (cbin < DESC_WIDTH)
        m = mag[y0 : y1 + 1, x0 : x1 + 1][inside]
        a = (ang[y0 : y1 + 1, x0 : x1 + 1][inside] - theta) % (2 * np.pi)
        obin = a * DESC_BINS / (2 * np.pi)
        rb, cb = rbin[inside], cbin[inside]
        wgt = m * np.exp(-(rx[inside] ** 2 + ry[inside] ** 2) / (2 * (0.5 * DESC_WIDTH) ** 2))
        r0, c0, o0 = np.floor(rb).astype(int), np.floor(cb).astype(int), np.floor(obin).astype(int)
        fr, fc, fo = rb - r0, cb - c0, obin - o0
        side, depth = DESC_WIDTH + 2, DESC_BINS + 2
        flat = np.zeros(desc.size)
        corner = ((r0 + 1) * side + c0 + 1) * depth
        turns = [(o0 % DESC_BINS, 1 - fo), ((o0 + 1) % DESC_BINS, fo)]
        for dr, wr in enumerate((wgt * (1 - fr), wgt * fr)):
            for dc, wc in enumerate((wr * (1 - fc), wr * fc)):
                cell = corner + (dr * side + dc) * depth
                for turn, wo in turns:
                    flat += np.bincount(cell + turn, weights=wc * wo, minlength=desc.size)
        desc = flat.reshape(desc.shape)
    vec = desc[1:-1, 1:-1, :DESC_BINS].reshape(-1)
    norm = np.linalg.norm(vec)
    if norm > 0:
        vec = np.minimum(vec / norm, DESC_CLAMP)
        norm = np.linalg.norm(vec)
        if norm > 0:
            vec = vec / norm
    return np.minimum(255, np.floor(512 * vec)).astype(np.int16)


def detect(img: np.ndarray):
    """Keypoints of a grey image (floats in [0, 1], rows top to bottom).

    Returns ``x, y, scale, orientation`` (float32 arrays, image pixels and
    radians in [-pi, pi)) and ``descriptors`` (``n x 128`` int16), sorted by
    (y, x, scale, orientation).
    """
    if img.ndim != 2 or min(img.shape) < 4:
        return _empty()
    gauss, dogs = _pyramid(img)
    k = 2.0 ** (1.0 / SCALES)
    rows = []
    for o, (g, dog) in enumerate(zip(gauss, dogs)):
        pts, off, _ = _refine(dog, _extrema(dog))
        if len(pts) == 0:
            continue
        grads = {}
        for (z, y, x), (ox, oy, oz) in zip(pts, off):
            layer = int(z)
            if layer not in grads:
                grads[layer] = _gradients(g[layer])
            mag, ang = grads[layer]
            sigma_oct = SIGMA * k ** (z + oz)
            py, px = y + oy, x + ox
            for theta in _orientations(mag, ang, py, px, sigma_oct):
                d = _descriptor(mag, ang, py, px, sigma_oct, theta)
                factor = 2.0**o / 2.0
                rows.append((py * factor, px * factor, sigma_oct * factor, theta, d))
    if not rows:
        return _empty()
    rows.sort(key=lambda r: (r[0], r[1], r[2], r[3]))
    ys = np.array([r[0] for r in rows], dtype=np.float32)
    xs = np.array([r[1] for r in rows], dtype=np.float32)
    ss = np.array([r[2] for r in rows], dtype=np.float32)
    ts = np.array([r[3] for r in rows], dtype=np.float32)
    ds = np.stack([r[4] for r in rows])
    return xs, ys, ss, ts, ds


def _empty():
    z = np.zeros(0, dtype=np.float32)
    return z, z, z, z, np.zeros((0, DESC_WIDTH * DESC_WIDTH * DESC_BINS), dtype=np.int16)
