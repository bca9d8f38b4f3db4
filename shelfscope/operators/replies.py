"""Check stored prompts against the replies they got, so that failures are sent again instead of scored as average."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope import config
from shelfscope.functions import text


def audit_replies(prompts: DataFrame, responses: DataFrame) -> DataFrame:
    """Every prompt with its number of ``attempts`` and their ``outcome``.

    ``unanswered``: no reply. ``failed``: each reply is NULL, has an error, or is itself an error message.
    ``unscored``: a trend or demand prompt with replies, but none that holds a score. Otherwise ``usable``.
    """
    reply = F.col("response")
    error_text = reduce(lambda a, b: a | b, [reply.startswith(start) for start in config.FAILED_REPLY_STARTS])
    good = reply.isNotNull() & F.col("error").isNull() & ~error_text
    found = responses.groupBy(F.col("prompt_hash").alias("_hash")).agg(
        F.count(F.lit(1)).alias("_attempts"), F.coalesce(F.bool_or(good), F.lit(False)).alias("_good"),
        F.coalesce(F.bool_or(good & text.has_score(reply)), F.lit(False)).alias("_scored"))
    outcome = (F.when(F.col("_attempts").isNull(), "unanswered").when(~F.col("_good"), "failed")
               .when(F.col("task").isin("trend", "demand") & ~F.col("_scored"), "unscored").otherwise("usable"))
    return prompts.join(found, F.col("prompt_hash") == F.col("_hash"), "left").select(
        "prompt_hash", "product_id", "task", "system", "prompt", F.coalesce("_attempts", F.lit(0)).alias("attempts"),
        outcome.alias("outcome"))


def to_send_again(audited: DataFrame) -> DataFrame:
    """The prompts without a usable reply, in the layout that the batch model call takes."""
    return audited.where("outcome <> 'usable'").select("product_id", "task", "system", "prompt", "prompt_hash")
