"""Join lookup tables to both endpoints of home-to-work flows, which can be heavily skewed by work block."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfmile.functions.counts import total
from halfmile.operators.skew import fits_broadcast, salted_join
from halfmile.runtime import estimate_num_partitions

_ENDPOINT_COLUMNS = {"work": "w_geocode", "home": "h_geocode"}
_FLOWS_PER_TASK = 500_000


def join_endpoints(
    flows: DataFrame, blocks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a narrow block table keyed by `geoid10` to both endpoints, adding `home_...` and `work_...` columns."""
    can_broadcast = fits_broadcast(blocks)
    result = flows
    num_partitions = (
        None
        if can_broadcast
        else estimate_num_partitions(flows, flows.count(), _FLOWS_PER_TASK)
    )
    for end, join_key in _ENDPOINT_COLUMNS.items():
        lookup = _rename_for_endpoint(blocks, end)
        if can_broadcast:
            result = result.join(F.broadcast(lookup), join_key, how)
        else:
            result = salted_join(
                result, lookup, [join_key], how, key_source=flows, tasks=num_partitions
            )
    return result


def sum_between_areas(
    flows: DataFrame,
    areas: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Aggregate flows by `home_<area>` and `work_<area>`, using the lookup table `areas` (`geoid10`, area).

    `measures` maps output columns to the SQL expressions to sum; nulls count as 0. With `how="left"`,
    flows with an unmatched block get a null area instead of being dropped.
    """
    home_col, work_col = (f"{end}_{areas.columns[1]}" for end in ("home", "work"))
    totals = [total(name).alias(name) for name in measures]
    flows = flows.selectExpr(
        *_ENDPOINT_COLUMNS.values(),
        *by,
        *(f"{sql} AS {name}" for name, sql in measures.items()),
    )
    return (
        join_endpoints(flows, areas, how).groupBy(*by, home_col, work_col).agg(*totals)
    )


def _rename_for_endpoint(blocks: DataFrame, end: str) -> DataFrame:
    return blocks.toDF(
        *(
            _ENDPOINT_COLUMNS[end] if name == "geoid10" else f"{end}_{name}"
            for name in blocks.columns
        )
    )
