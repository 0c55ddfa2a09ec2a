"""Logistic regression models fitted with Spark ML, saved as a table of weights, and scored in plain SQL."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.errors import ConvergenceError
from loanloom.functions.sql import without_whole_stage_codegen, double_literal
from loanloom.models.terms import Term, feature_vector
from loanloom.sources.tables import literal_table
from loanloom.sources.warehouse import Warehouse

INTERCEPT = "intercept"

# L2 penalty: the objective is mean log loss plus this times the sum of squared weights. The intercept is not penalized.
WEIGHT_PENALTY = 0.0005

MAX_ITERATIONS = 300

_SCORECARD_COLUMNS = {
    "position": "int",
    "feature": "string",
    "level": "string",
    **dict.fromkeys(("centre", "scale", "low", "high", "weight"), "double"),
    "training_rows": "bigint",
}


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression model and its feature preprocessing."""

    terms: tuple[Term, ...]
    weights: tuple[float, ...]
    intercept: float
    training_rows: int

    @property
    def version(self) -> str:
        """A content hash covering every parameter that affects scoring."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]

    @property
    def contributions(self) -> list[str]:
        """SQL expressions for each term's contribution to the log-odds."""
        return [
            f"{double_literal(weight)} * {term.expression}"
            for term, weight in zip(self.terms, self.weights)
        ]

    @property
    def probability(self) -> str:
        log_odds = " + ".join(
            [
                without_whole_stage_codegen(double_literal(self.intercept)),
                *self.contributions,
            ]
        )
        return f"1 / (1 + exp(-({log_odds})))"

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row for the intercept and one per term."""
        term_weights = zip(
            (Term(INTERCEPT), *self.terms), (self.intercept, *self.weights)
        )
        rows = [
            {
                "position": position,
                **asdict(term),
                "weight": weight,
                "training_rows": self.training_rows,
            }
            for position, (term, weight) in enumerate(term_weights)
        ]
        return literal_table(spark, _SCORECARD_COLUMNS, rows)

    def save(self, warehouse: Warehouse, table_name: str) -> None:
        with warehouse.transaction() as transaction:
            transaction.replace(table_name, self.as_table(warehouse.spark))

    @classmethod
    def load(cls, warehouse: Warehouse, table_name: str) -> "Scorecard":
        intercept_row, *term_rows = sorted(
            warehouse[table_name].collect(), key=lambda row: row.position
        )
        terms = tuple(
            Term(*(row[field.name] for field in fields(Term))) for row in term_rows
        )
        return cls(
            terms,
            tuple(row.weight for row in term_rows),
            intercept_row.weight,
            intercept_row.training_rows,
        )


def fit_scorecard(
    training_df: DataFrame,
    label_column: str,
    terms: Sequence[Term],
    tolerance: float = 1e-4,
    max_iterations: int = MAX_ITERATIONS,
) -> Scorecard:
    """Fit a logistic regression that predicts the boolean ``label_column``.

    If either class is missing, returns an intercept-only model that predicts the smoothed base rate.
    Raises ``ConvergenceError`` if training reaches ``max_iterations``.
    """
    row_count, positive_count = training_df.selectExpr(
        "count(*)", f"count_if({label_column})"
    ).first()
    if positive_count in (0, row_count):
        return Scorecard(
            (),
            (),
            math.log((positive_count + 0.5) / (row_count - positive_count + 0.5)),
            row_count,
        )
    # Double the penalty because Spark halves regParam. Disable standardization because the terms are already scaled.
    estimator = LogisticRegression(
        regParam=2 * WEIGHT_PENALTY,
        standardization=False,
        tol=tolerance,
        maxIter=max_iterations,
    )
    model = estimator.fit(
        training_df.select(
            feature_vector(terms), col(label_column).cast("double").alias("label")
        )
    )
    if model.summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"the model of {label_column} did not converge in {max_iterations} iterations"
        )
    return Scorecard(
        tuple(terms),
        tuple(model.coefficients.toArray().tolist()),
        model.intercept,
        row_count,
    )
