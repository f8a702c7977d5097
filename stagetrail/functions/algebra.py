"""Solve small systems of linear equations, one per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def solve_linear_system(matrix: str) -> Column:
    """Solve a system given as an augmented matrix: rows of coefficients plus the right-hand side.

    Uses Gauss-Jordan elimination without pivoting, which is suitable for diagonally dominant
    systems such as that of an absorbing Markov chain.
    """
    elimination_sql = (
        "if(i = k, cell, cell * rows[k][k] - row[k] * pivot_cell) / rows[k][k]"
    )
    return expr(f"""aggregate(
        sequence(0, size({matrix}) - 1),
        {matrix},
        (rows, k) -> transform(
            rows, (row, i) -> zip_with(row, rows[k], (cell, pivot_cell) -> {elimination_sql})
        ),
        rows -> transform(rows, row -> element_at(row, -1))
    )""")
