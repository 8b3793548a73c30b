"""Comparing a Spark result with an expected pandas frame, key by key."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") \
                and not isinstance(s.dropna().iloc[0], pd.Timestamp):
            out[c] = pd.to_datetime(s)
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same key set and, per key, equal values (floats within tolerance, NaN == NULL)."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns),
                                                                list(expected.columns))
    a = _normalize(actual).sort_values(keys).reset_index(drop=True)
    e = _normalize(expected)[list(actual.columns)].sort_values(keys).reset_index(drop=True)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) \
                and not pd.api.types.is_bool_dtype(x):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: {int((~ok).sum())} values differ, e.g. " \
                             f"{a.loc[~ok, keys + [c]].head(3).to_dict('records')} vs " \
                             f"{e.loc[~ok, keys + [c]].head(3).to_dict('records')}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q and not (
                isinstance(p, (list, np.ndarray)) and list(p) == list(q))]
            assert not bad, f"column {c}: {len(bad)} values differ, e.g. " \
                            f"{[(xs[i], ys[i]) for i in bad[:3]]}"
