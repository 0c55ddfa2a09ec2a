"""Score applications for default risk as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.models.baseline import BASELINE_MODEL_TABLE, score_applications
from loanloom.models.scorecard import Scorecard
from loanloom.schema.tables import STAGING
from loanloom.sources.warehouse import Transaction, Warehouse
from loanloom.streaming.sink import read_inbox, start_stream

LIVE_SCORES = "live_default_scores"


def start_scoring(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Append a score for each staged application. The saved baseline model is loaded once, at startup."""
    model = Scorecard.load(warehouse, BASELINE_MODEL_TABLE)

    def score_batch(transaction: Transaction, staged_df: DataFrame) -> None:
        transaction.append(LIVE_SCORES, score_applications(model, staged_df))

    return start_stream(
        LIVE_SCORES,
        read_inbox(warehouse.spark, inbox, STAGING),
        warehouse,
        score_batch,
        every,
    )
