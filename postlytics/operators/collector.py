"""The collector's filter: relay lines that are posts about a tracked term."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.json_text import is_object, object_of, parse_object, string_member
from postlytics.functions.text import mentions_any
from postlytics.schemas import RELAY_MEMBERS
from postlytics.vocab import TRACKED_TERMS


def collect_tracked_posts(relay: DataFrame, terms: Iterable[str] = TRACKED_TERMS) -> DataFrame:
    """Relay lines to publish: JSON objects whose text mentions a term.

    Null messages, keep-alive lines, notices, damaged JSON and posts without a
    match are dropped; kept lines are passed on exactly as received.
    Columns: seq, value.
    """
    doc = parse_object(F.col("message"), RELAY_MEMBERS)
    parsed = relay.where(F.col("message").isNotNull()).select("seq", "message", F.inline(F.array(F.struct(doc.alias("_doc")))))
    text = string_member(object_of(F.col("_doc"))["text"])
    hit = F.coalesce(mentions_any(text, terms), F.lit(False))
    return parsed.where(is_object(F.col("_doc")) & hit).select("seq", F.col("message").alias("value"))
