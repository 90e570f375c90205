"""Linear regressions of many groups at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType


def grouped_effects(rows: DataFrame, group: str, base: str, drivers: Sequence[str], target: str,
                    tolerance: float = 1e-12) -> DataFrame:
    """What one unit more of each driver adds to ``target``, for each ``group``.

    Every value of ``base`` has an amount of its own in each group, to which
    the effects are added. Returns ``group``, ``n`` (rows), ``<driver>_effect``
    for each driver, and ``explained_share``: how much of the squared
    differences from the base means the effects explain (0 if there are none).
    Drivers that never change, or that follow from others, leave several
    equally good answers; the smallest effects are given. All values must be
    finite.

    One aggregation finds the products of differences from the base means, so
    no row is read twice and a busy group is summed where its rows lie. Only a
    small matrix for each group reaches Python.
    """
    names = [*drivers, target]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    by_base = rows.groupBy(group, base).agg(
        F.count(F.lit(1)).alias("n"), *(F.covar_pop(names[a], names[b]).alias(f"p{a}_{b}") for a, b in pairs))
    products = by_base.groupBy(group).agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.col(f"p{a}_{b}") * F.col("n")) for a, b in pairs)).alias("products"))
    columns = [*(f"{d}_effect" for d in drivers), "explained_share"]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            solved = np.zeros((len(batch), len(columns)))
            for row, values in enumerate(batch.pop("products")):
                matrix = np.zeros((len(names), len(names)))
                for (a, b), value in zip(pairs, values):
                    matrix[a, b] = matrix[b, a] = value
                if matrix[-1, -1] > 0:
                    # every column in units of its own spread, so that large and small drivers count alike
                    spread = np.sqrt(np.diag(matrix))
                    spread[spread == 0] = 1
                    scaled = matrix / spread / spread[:, None]
                    effects = np.linalg.pinv(scaled[:-1, :-1], rcond=tolerance, hermitian=True) @ scaled[:-1, -1]
                    solved[row, :-1] = effects * spread[-1] / spread[:-1]
                    solved[row, -1] = 2 * effects @ scaled[:-1, -1] - effects @ scaled[:-1, :-1] @ effects
            yield pd.concat([batch, pd.DataFrame(solved, columns=columns, index=batch.index)], axis=1)

    schema = StructType(products.schema.fields[:2])
    for name in columns:
        schema.add(name, DoubleType())
    return products.mapInPandas(solve, schema)
