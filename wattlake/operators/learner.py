"""Per-fold gradient boosting for the walk-forward candidate forecast.

Spark groups the training and prediction rows of one fold (a zone and a
refit day) and hands them to ``fit_predict`` through ``applyInPandas``; a
fold holds at most one training window of one zone, so it fits in a task
whatever the size of the lake. The model is a small histogram-binned
boosting of depth-limited regression trees with sample weights, under
squared loss (the megawatt objective) or pinball loss at the fold's tau (the
euro objective). Missing feature values fall into their own bin.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def weighted_quantile(values: np.ndarray, weights: np.ndarray, q: float) -> float:
    order = np.argsort(values, kind="mergesort")
    v, w = values[order], weights[order]
    cw = np.cumsum(w)
    if cw[-1] <= 0:
        return float(np.quantile(values, q))
    idx = int(np.searchsorted(cw, q * cw[-1], side="left"))
    return float(v[min(idx, len(v) - 1)])


def bin_edges(x: np.ndarray, n_bins: int) -> np.ndarray:
    finite = x[np.isfinite(x)]
    if finite.size == 0:
        return np.array([])
    qs = np.quantile(finite, np.linspace(0, 1, n_bins + 1)[1:-1])
    return np.unique(qs)


def to_bins(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin 0 holds missing values; finite values go to 1..len(edges)+1."""
    b = np.searchsorted(edges, x, side="right") + 1
    b[~np.isfinite(x)] = 0
    return b


# Up to this many rows, counting all features at once is faster than one after another.
FEW_ROWS = 1500


def _histogram(codes, cells, width, rows, gw, w, known=None):
    """Weighted gradient, weight and row count of every feature's bins. ``known``
    holds the last two if they were counted before. Many rows are counted one feature
    at a time, so that its bins stay in the processor's cache; few rows all at once,
    by their ``cells`` (a row's bins, numbered through over the features)."""
    hist = np.empty((3, len(codes), width))
    whole = len(rows) == len(w)
    if not whole:
        gw, w = gw[rows], w[rows]
    sums = [gw] if known is not None else [gw, w, None]
    if len(rows) <= FEW_ROWS:
        cell = (cells if whole else cells.take(rows, axis=0)).ravel()
        for k, x in enumerate(sums):
            x = None if x is None else np.repeat(x, len(codes))
            hist[k] = np.bincount(cell, x, hist[k].size).reshape(hist[k].shape)
    else:
        for j, code in enumerate(codes):
            code = code if whole else code[rows]
            for k, x in enumerate(sums):
                hist[k, j] = np.bincount(code, x, width)
    if known is not None:
        hist[1:] = known
    return hist


def _best_split(hist, min_leaf):
    """Feature and last bin of the left side with the largest gain, or None."""
    g, w, n = np.cumsum(hist, axis=2)
    total_g, total_w, total_n = g[0, -1], w[0, -1], n[0, -1]
    if total_w <= 0:
        return None
    rest = total_w - w
    ok = (n >= min_leaf) & (n <= total_n - min_leaf) & (w > 0) & (rest > 0)
    base = total_g ** 2 / total_w
    # in place, since new arrays would take longer than the arithmetic
    right = total_g - g
    with np.errstate(divide="ignore", invalid="ignore"):
        for side, weight in ((g, w), (right, rest)):
            side *= side
            side /= weight
    g += right
    g -= base
    g[~ok] = -np.inf
    at = int(np.argmax(g))
    return divmod(at, g.shape[1]) if g.flat[at] > 1e-9 * base else None


def _grow(codes, cells, width, gw, w, rows, hist, levels, min_leaf, leaves):
    """A tree of at most ``levels`` more splits in depth over ``rows``."""
    split = _best_split(hist, min_leaf) if levels and len(rows) >= 2 * min_leaf else None
    if split is None:
        leaves.append(rows)
        return ("leaf", len(leaves) - 1)
    j, k = split
    is_left = codes[j][rows] <= k
    sides = [rows[is_left], rows[~is_left]]
    hists = [None, None]
    # without another level, or with too few rows for one, nothing needs counting
    if levels > 1 and max(map(len, sides)) >= 2 * min_leaf:
        # the smaller side is counted; the other one is what remains
        small = int(len(sides[1]) < len(sides[0]))
        hists[small] = _histogram(codes, cells, width, sides[small], gw, w)
        hists[1 - small] = hist - hists[small]
    return ("split", j, k, *[_grow(codes, cells, width, gw, w, r, h, levels - 1, min_leaf, leaves) for r, h in zip(sides, hists)])


def _apply(node, xb, out, idx, values):
    if node[0] == "leaf":
        out[idx] = values[node[1]]
        return
    _, j, k, left, right = node
    m = xb[idx, j] <= k
    _apply(left, xb, out, idx[m], values)
    _apply(right, xb, out, idx[~m], values)


def boost(x_train, y, w, x_pred, tau=None, rounds=60, learning_rate=0.1, max_depth=3,
          n_bins=32, min_leaf=20):
    """Fit on (x_train, y, w) and predict x_pred. ``tau`` selects pinball loss."""
    edges = [bin_edges(x_train[:, j], n_bins) for j in range(x_train.shape[1])]
    codes = [to_bins(x_train[:, j], e) for j, e in enumerate(edges)]
    # a feature with the same bin everywhere can't split anything
    used = [j for j, code in enumerate(codes) if len(code) and code.min() < code.max()]
    codes = [codes[j] for j in used]
    xp = np.column_stack([to_bins(x_pred[:, j], edges[j]) for j in used]) if used else np.zeros((len(x_pred), 0), int)
    width = max((len(edges[j]) + 2 for j in used), default=1)
    cells = np.column_stack([code + j * width for j, code in enumerate(codes)]) if used else None
    quantile = tau is not None
    f0 = weighted_quantile(y, w, tau) if quantile else float(np.average(y, weights=w))
    fit = np.full(len(y), f0)
    pred = np.full(len(x_pred), f0)
    all_idx = np.arange(len(y))
    pidx = np.arange(len(x_pred))
    known = None
    for _ in range(rounds if used else 0):
        resid = y - fit
        grad = np.where(resid > 0, tau, tau - 1.0) if quantile else resid
        leaves = []
        gw = grad * w
        hist = _histogram(codes, cells, width, all_idx, gw, w, known)
        known = hist[1:]
        tree = _grow(codes, cells, width, gw, w, all_idx, hist, max_depth, min_leaf, leaves)
        if quantile:
            vals = np.array([weighted_quantile(resid[ix], w[ix], tau) if len(ix) else 0.0 for ix in leaves])
        else:
            vals = np.array([np.average(resid[ix], weights=w[ix]) if w[ix].sum() > 0 else 0.0 for ix in leaves])
        for ix, value in zip(leaves, vals):
            fit[ix] += learning_rate * value
        pstep = np.empty(len(x_pred))
        _apply(tree, xp, pstep, pidx, vals)
        pred += learning_rate * pstep
    return pred


def fold_weights(pdf: pd.DataFrame, clip_q: float, floor: float) -> np.ndarray:
    """Cost weights computed on the fold's own training rows (no future prices)."""
    s = (pdf["price_day_ahead"] - pdf["price_long"]).abs().to_numpy(dtype=float)
    known = np.isfinite(s)
    if not known.any():
        return np.ones(len(s))
    k = s[known]
    cap, med = np.quantile(k, clip_q), np.median(k)
    w = np.where(known, np.minimum(s, cap), med)
    m = w.mean()
    return np.ones(len(s)) if m == 0 else np.maximum(w / m, floor)


def make_fit_predict(features, objective: str, weighted: bool, clip_q: float, floor: float,
                     rounds: int, learning_rate: float, max_depth: int, n_bins: int, keep=("zone", "valid_time_utc")):
    """The grouped function: rows with ``_role`` 'train' fit the model, rows
    with 'predict' receive ``candidate_mw`` beside their ``keep`` columns."""

    def fit_predict(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["_role"] == "train"]
        pred = pdf[pdf["_role"] == "predict"]
        out = pred[list(keep)].copy()
        if len(pred) == 0:
            out["candidate_mw"] = pd.Series(dtype=float)
            return out
        if len(train) == 0:
            out["candidate_mw"] = np.nan
            return out
        y = train["actual_mw"].to_numpy(dtype=float)
        w = fold_weights(train, clip_q, floor) if weighted else np.ones(len(train))
        tau = train["tau"].iloc[0] if objective == "euros" else None
        tau = None if tau is None or not np.isfinite(tau) else float(tau)
        xt = train[list(features)].to_numpy(dtype=float)
        xp = pred[list(features)].to_numpy(dtype=float)
        out["candidate_mw"] = boost(xt, y, w, xp, tau, rounds, learning_rate, max_depth, n_bins)
        return out

    return fit_predict
