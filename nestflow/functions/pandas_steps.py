"""Per-group pandas steps run inside Spark tasks.

The module is shipped to the Python workers by value, so jobs need no package installed on the
executors for these steps.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def walk_cycles(pdf: pd.DataFrame, batch_size: int) -> pd.DataFrame:
    """One feed's cycles: which versions each cycle reads and the cursor after it.

    From cursor c a cycle reads the versions in (c, c+B] and moves to the highest one read; with
    none it moves one step, never beyond the head. Rows with a version say "cycle k read it";
    rows without one carry the cursor after cycle k.
    """
    source = pdf["source"].iloc[0]
    c = int(pdf["_start"].iloc[0])
    vs = sorted(int(v) for v in pdf["_commit_version"])
    head = vs[-1]
    out_cycle, out_version, out_cursor = [], [], []
    i, k = 0, 0
    while c < head:
        k += 1
        hi = c + batch_size
        j = i
        while j < len(vs) and vs[j] <= hi:
            out_cycle.append(k)
            out_version.append(vs[j])
            out_cursor.append(None)
            j += 1
        c = vs[j - 1] if j > i else min(c + 1, head)
        i = j
        out_cycle.append(k)
        out_version.append(None)
        out_cursor.append(c)
    return pd.DataFrame({"source": source, "cycle": out_cycle,
                         "version": pd.array(out_version, dtype="Int64"),
                         "cursor": pd.array(out_cursor, dtype="Int64")})


