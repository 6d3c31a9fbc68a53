"""Geometric checks of the keypoint detector on made-up images."""

from __future__ import annotations

import numpy as np

from visbag.operators import sift


def _texture(seed: int, cells: int = 30, scale: int = 4) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return sift.blur(np.kron(rng.random((cells, cells)), np.ones((scale, scale))), 1.0).astype(np.float32)


def test_flat_image_has_no_keypoints():
    assert len(sift.detect(np.full((64, 64), 0.4, np.float32))[0]) == 0


def test_blob_gives_a_keypoint_at_its_centre_growing_with_it():
    yy, xx = np.mgrid[0:96, 0:96]
    scales = []
    for radius in (3.0, 6.0):
        img = 0.2 + 0.6 * np.exp(-((yy - 40) ** 2 + (xx - 50) ** 2) / (2 * radius**2))
        x, y, s, o, d = sift.detect(img.astype(np.float32))
        near = np.hypot(x - 50, y - 40) < 2
        assert near.any()
        scales.append(s[near].max())
        assert d.shape[1] == 128 and d.min() >= 0 and d.max() <= 255
        assert (o >= -np.pi).all() and (o < np.pi).all()
    assert scales[1] > scales[0]


def test_translation_moves_keypoints_with_the_image():
    tex = _texture(3)
    x, y, *_ = sift.detect(tex)
    shifted = np.pad(tex, ((8, 0), (8, 0)), mode="reflect")
    x2, y2, *_ = sift.detect(shifted)
    before = {(round(float(a)), round(float(b))) for a, b in zip(x, y) if 12 < a < 100 and 12 < b < 100}
    after = {(round(float(a)) - 8, round(float(b)) - 8) for a, b in zip(x2, y2)}
    assert len(before & after) >= 0.8 * len(before)


def test_rotation_keeps_descriptors_similar():
    tex = _texture(4)
    x, y, s, o, d = sift.detect(tex)
    rot = np.rot90(tex).copy()
    x2, y2, s2, o2, d2 = sift.detect(rot)
    n = tex.shape[1]
    matched, close = 0, 0
    for i in range(len(x)):
        if not (16 < x[i] < n - 16 and 16 < y[i] < n - 16):
            continue
        # rot90 maps (x, y) to (y, n - 1 - x).
        j = np.argmin(np.hypot(x2 - y[i], y2 - (n - 1 - x[i])) + 100 * np.abs(s2 - s[i]))
        if np.hypot(x2[j] - y[i], y2[j] - (n - 1 - x[i])) < 1.5:
            matched += 1
            cands = np.nonzero(np.hypot(x2 - x2[j], y2 - y2[j]) < 0.5)[0]
            best = min(np.linalg.norm(d2[c].astype(float) - d[i].astype(float)) for c in cands)
            if best < 0.5 * np.linalg.norm(d[i].astype(float)):
                close += 1
    assert matched > 20 and close >= 0.6 * matched


def test_keypoints_are_ordered():
    x, y, s, o, _ = sift.detect(_texture(5))
    keys = list(zip(y, x, s, o))
    assert keys == sorted(keys)


def test_extrema_are_the_highest_and_lowest_of_their_neighbours():
    dog = np.random.default_rng(4).integers(-9, 10, size=(5, 12, 14)) / 100
    want = []
    for z, y, x in np.ndindex(3, 10, 12):
        block, value = dog[z : z + 3, y : y + 3, x : x + 3], dog[z + 1, y + 1, x + 1]
        if value > 0.005 and value == block.max() or value < -0.005 and value == block.min():
            want.append([z + 1, y + 1, x + 1])
    assert want and sift._extrema(dog).tolist() == want
