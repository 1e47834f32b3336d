"""Route each email to a use case, then extract entities with that use case's tagger."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.operators import routing, tagger
from sortroom.operators.scaling import join_summary

_ROUTE_COLUMNS = ("mail_id", "application_id", "use_case_id")


class ExtractionResult(NamedTuple):
    """Routed emails, split by whether a tagger was available.

    Attributes:
        tagged: Emails whose use case has a tagger, with their extracted ``entities``.
        untagged: All other emails, including those with no assigned use case.
    """

    tagged: DataFrame
    untagged: DataFrame


def route_and_extract(
    mails: DataFrame, classifiers: routing.Classifiers, taggers: tagger.Taggers
) -> ExtractionResult:
    """Route already deduplicated emails and tag the bodies of those whose use case has a tagger."""
    mails = mails.select("mail_id", "application_id", "body")
    tagger_use_cases = taggers.profiles.select(
        "use_case_id", F.lit(True).alias("is_served")
    )
    routes = routing.route(mails, classifiers).select("mail_id", "use_case_id")
    routes = join_summary(
        routes, tagger_use_cases, "use_case_id", "left", spread_by="mail_id"
    )
    routed_mails = materialize(mails.join(routes, "mail_id"))
    tagger_input = routed_mails.filter("is_served").select(
        *_ROUTE_COLUMNS,
        F.col("mail_id").alias("example_id"),
        F.col("body").alias("sentence"),
    )
    return ExtractionResult(
        tagged=tagger.tag(tagger_input, taggers).select(*_ROUTE_COLUMNS, "entities"),
        untagged=routed_mails.filter(F.col("is_served").isNull()).select(
            *_ROUTE_COLUMNS
        ),
    )
