"""Tests that compare effective-dated version lookups with a brute-force daily search."""

from hypothesis import example, given
from hypothesis import strategies as st

from tallyhouse import Period
from tallyhouse.operators.versions import (
    explode_spans_by_day,
    get_latest_versions,
    build_timeline,
    find_timeline_errors,
    resolve_daily_versions,
)
from tallyhouse.spec import Validity
from tests.support import bag, make_df, jan, to_tuples

SCHEMA = "id int, starts date, ends date"
VALIDITY = Validity("id", "starts", "ends")
DAYS = st.one_of(st.none(), *[st.integers(1, 31).map(jan)] * 5)
VERSIONS = st.dictionaries(
    st.tuples(st.integers(1, 4), DAYS), DAYS, min_size=10, max_size=40
)


@given(VERSIONS)
@example(
    {
        (1, jan(1)): None,
        (1, jan(8)): jan(20),
        (1, jan(10)): jan(11),
        (1, jan(15)): jan(14),
    }
)
def test_each_day_resolves_to_valid_version_with_latest_start(spark, end_dates):
    period = Period(jan(5), jan(25))
    start_by_entity_day = {}
    for (entity, start), end in end_dates.items():
        for day in period.days():
            if start and start <= day <= (end or day):
                start_by_entity_day[entity, day] = max(
                    start, start_by_entity_day.get((entity, day), start)
                )
    expected = bag((*key, start) for key, start in start_by_entity_day.items())

    versions_df = make_df(
        spark, SCHEMA, [(*key, end) for key, end in end_dates.items()]
    )
    assert (
        bag(
            explode_spans_by_day(
                build_timeline(versions_df, VALIDITY, [], period)
            ).select("id", "on_date", "starts")
        )
        == expected
    )
    assert (
        bag(
            resolve_daily_versions(versions_df, VALIDITY, period.days()).select(
                "id", "on_date", "starts"
            )
        )
        == expected
    )
    latest_start_by_entity = dict(
        sorted((entity, start) for entity, _, start in expected)
    )
    assert bag(
        get_latest_versions(versions_df, VALIDITY, period).select("id", "starts")
    ) == bag(latest_start_by_entity.items())


def test_gaps_and_overlaps_are_measured_in_days_ignoring_reversed_versions(spark):
    spans = [(1, 5), (4, 9), (7, 6), (10, 12), (15, 20)]
    errors_df = find_timeline_errors(
        make_df(spark, SCHEMA, [(1, jan(start), jan(end)) for start, end in spans]),
        VALIDITY,
    )
    assert sorted(
        to_tuples(errors_df.select("starts", "next_start", "fault", "days"))
    ) == [
        (jan(1), jan(4), "overlap", 2),
        (jan(7), None, "reversed", None),
        (jan(10), jan(15), "gap", 2),
    ]
