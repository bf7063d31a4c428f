"""LLM prompts for daily news briefings and financial report extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.sources.schemas import STATEMENT_METRICS

LANGUAGES = {"en": "English", "ru": "Russian"}

_BRIEFING_TEMPLATE = """\
Write today's briefing, in %s, for investors in Kazakhstan. Use only the numbered headlines below.

%s

Reply with one JSON object and nothing else:
- "headline": the day's main development, in at most 20 words
- "kz_bullets": three or four bullets on the home market
- "world_bullets": two or three bullets on events abroad that bear on it
A bullet is {"text": one sentence, "ref": the number of the headline it rests on}."""

_REPORT_REPLY_INSTRUCTIONS = (
    'Reply with one JSON object. Give the report\'s "currency" and its "units" (thousands, millions'
    " or billions). Copy figures as plain numbers, and use null for any that the report lacks."
)
# Extraction prompts for an attached report, keyed by reply kind.
REPORT_PROMPTS = {
    "statement_reply": (
        f"Read the statements for the period that this report covers. {_REPORT_REPLY_INSTRUCTIONS}"
        f" Its other fields are: {', '.join(STATEMENT_METRICS)}. Outflows of cash are negative."
    ),
    "flows_reply": (
        f"Trace this report's income statement from revenue to net income. {_REPORT_REPLY_INSTRUCTIONS}"
        ' Under "flows", list each line as {"source": label, "target": label, "value": amount}.'
    ),
    "ebitda_reply": (
        f"Search this report, notes included. {_REPORT_REPLY_INSTRUCTIONS}"
        ' Its other fields are "ebitda" and "depreciation_amortization".'
    ),
}


def briefing_prompts(contexts: DataFrame) -> DataFrame:
    """Build one prompt per briefing date and language."""
    language_map = F.create_map(
        *[F.lit(item) for pair in LANGUAGES.items() for item in pair]
    )
    return contexts.select(
        "*", F.explode(language_map).alias("language", "name")
    ).select(
        "briefing_date",
        "language",
        F.format_string(_BRIEFING_TEMPLATE, "name", "context").alias("prompt"),
    )
