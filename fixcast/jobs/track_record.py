"""Point-in-time history features for a bug's assignee and reporter, as of filing time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fixcast.functions.dates import utc_year
from fixcast.functions.encoding import label
from fixcast.models.naive_bayes import NaiveBayesModel, predict_by_group
from fixcast.operators import metrics
from fixcast.operators.moments import GroupedMoments
from fixcast.operators.ordered import GroupOrder, max_before, sum_before
from fixcast.sources.scratch import materialize

# Entity types that support history features, mapped to their two-part composite keys.
ENTITY_KEYS = {
    "assignee": "assignee_id, 0L",
    "reporter": "reporter_id, 0L",
    "pair": "reporter_id, assignee_id",
}
_BASE_COLUMNS = ["assignee_id", "reporter_id", "opening", "closing", "label"]


def with_history_features(closed_bugs: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Return closed bugs with their ``label`` and history features for the given entities from ``ENTITY_KEYS``.

    The features cover the entity's other bugs that closed strictly before this one opened: their count
    (``<entity>_bugs``), fixed count (``_fixed``) and latest closing time (``_last_closing``). To avoid a
    self-join, they are computed as running totals over each entity's opening and closing events.
    """
    event_exprs = [
        f"{ENTITY_KEYS[entity]}, {entity_index}, {time_col}, {is_closing}"
        for entity_index, entity in enumerate(entities)
        for is_closing, time_col in enumerate(["opening", "closing"])
    ]
    events = materialize(
        closed_bugs.select("*", label()).drop("outcome"), "closed-bugs"
    ).selectExpr(
        "*",
        f"stack({len(event_exprs)}, {', '.join(event_exprs)}) AS (person, partner, subject, moment, is_closing)",
    )
    event_order = GroupOrder.planned(
        events, ["person", "partner", "subject"], ["moment", "is_closing", "bug_id"]
    )
    running_totals = event_order.add(
        events,
        closings=sum_before("is_closing"),
        fixes=sum_before("is_closing * label"),
        last=max_before("if(is_closing = 1, struct(moment, bug_id), NULL)"),
    )

    # A bug whose closing timestamp precedes its opening is counted in its own running totals, so subtract
    # it. If it is also the latest closing, the previous one is read from its closing event's row.
    history_aggs = []
    for entity_index, entity in enumerate(entities):
        opening_filter = f"FILTER (WHERE subject = {entity_index} AND is_closing = 0)"
        history_aggs += [
            f"max(closings - int(closing < opening)) {opening_filter} AS {entity}_bugs",
            f"max(fixes - int(closing < opening) * label) {opening_filter} AS {entity}_fixed",
            f"max(last.moment) FILTER (WHERE subject = {entity_index} AND last.bug_id != bug_id) AS {entity}_last_closing",
        ]
    base_aggs = [f"max({name}) AS {name}" for name in _BASE_COLUMNS]
    return (
        running_totals.where("is_closing = 0 OR closing < opening")
        .groupBy("bug_id")
        .agg(*map(F.expr, base_aggs + history_aggs))
    )


def yearly_backtest(closed_bugs: DataFrame) -> DataFrame:
    """Compute naive Bayes accuracy on the bugs opened each year, training on bugs closed before that year.

    The features are the assignee, reporter and pair histories as of each bug's filing time.
    """
    feature_exprs = {
        "assignee_rate": "coalesce(try_divide(assignee_fixed, assignee_bugs), 0.5)",
        "reporter_rate": "coalesce(try_divide(reporter_fixed, reporter_bugs), 0.5)",
        "past_social": "pair_bugs",
    }
    features = with_history_features(closed_bugs, list(ENTITY_KEYS)).select(
        utc_year(col("opening")).alias("opening_year"),
        utc_year(col("closing")).alias("closing_year"),
        "label",
        *[F.expr(f"{expr} AS {name}") for name, expr in feature_exprs.items()],
    )
    features = materialize(features, "track-records")
    moments = GroupedMoments.of(
        features, list(feature_exprs), ["opening_year", "closing_year", "label"]
    )

    def fit_model(year: int) -> NaiveBayesModel | None:
        train_moments = moments.where(
            lambda group: group.closing_year < year and group.opening_year != year
        )
        return NaiveBayesModel.from_moments(train_moments)

    models = {
        year: fit_model(year)
        for year in sorted({group.opening_year for group in moments.cells})
    }
    return metrics.accuracy(
        predict_by_group(models, features, "opening_year"),
        ["opening_year", "train_bugs"],
    )
