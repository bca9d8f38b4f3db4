"""Model prompts rendered as columns, one per product and task.

A prompt is a list of facts, one ``name = value`` per line, and the system
text fixes the form of the reply. The forms are those that the parsers in
:mod:`shelfscope.functions.text` read: a line ``Score: N``, or three keyword
headings with phrases below them and a line ``Commercial value: N``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope import config

SCORE_FORM = "Begin your reply with one line of the form \"Score: N\", N from 1 (lowest) to 10. Explain it in one sentence below."

SYSTEM = {
    "trend": "Rate how fast interest in this item is growing. " + SCORE_FORM,
    "demand": "Rate how many people want to buy this item today. " + SCORE_FORM,
    "recommendation": ("A seller asks whether to stock this item. Decide from the facts alone. Name your verdict first: Highly "
                       "Recommended, Recommended, Caution or Avoid. Then say what speaks for it, what against it, "
                       "what to do next and what could go wrong."),
    "keywords": ("Write search phrases for this item, one per line and without numbers, below three headings on lines of "
                 "their own: Primary, Secondary, Long-tail. End with one line of the form \"Commercial value: N\", N from 1 to 10."),
}

# The facts that each task's prompt states.
FACTS = {
    "trend": ["title", "category", "platform", "price"],
    "demand": ["title", "category", "sales_count", "review_count"],
    "recommendation": ["title", "category", "platform", "price", "trend_score", "market_demand", "profit_potential",
                       "competition_level"],
    "keywords": ["title", "tags", "description"],
}


def prompt(task: str) -> Column:
    """The facts of ``task``, whole; a fact that is NULL or an empty list reads ``unknown``."""
    def value(name: str) -> Column:
        text = F.array_join(F.col(name), ", ") if name == "tags" else F.col(name).cast("string")
        return F.coalesce(F.when(text != "", text), F.lit("unknown"))
    return F.concat_ws("\n", *[F.concat(F.lit(f"{name} = "), value(name)) for name in FACTS[task]])


def prompt_hash(task: Column, system: Column, prompt: Column, options: dict = config.MODEL_OPTIONS) -> Column:
    """MD5 of the task, model options, system text and prompt: the key replies are cached under."""
    opts = ";".join(f"{k}={options[k]}" for k in sorted(options))
    return F.md5(F.concat_ws("\u0001", task, F.lit(opts), system, prompt))
