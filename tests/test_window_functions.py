"""Groups handed to a caller's window function; all rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd

from eventide.streaming.applied import frames


def test_groups_are_cut_from_one_frame():
    big = (1 << 60) + 1
    columns = {"n": pd.Series([np.array([big, 2]), np.array([np.nan]), np.array([3])]),
               "name": pd.Series([np.array(["a", None], dtype=object), np.array(["b"], dtype=object),
                                  np.array(["c"], dtype=object)])}
    first, second, third = frames(columns)
    assert first["n"].tolist() == [big, 2] and first["n"].dtype == np.int64 and first["name"].tolist() == ["a", None]
    assert second["n"].isna().all() and list(second.index) == [0]
    assert third.to_dict("records") == [{"n": 3, "name": "c"}]
    assert not list(frames({"n": pd.Series([], dtype=object)}))
