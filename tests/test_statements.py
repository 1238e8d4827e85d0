"""Compare jobs that can be expressed in plain SQL against reference queries run in DuckDB."""

import pytest

from halfmile.plans import (
    audits,
    commuting,
    geography,
    indexed_maps,
    layer_exchange,
    loads,
    map_layers,
    releases,
)
from halfmile.streaming import deliveries, totals
from tests.conftest import also_on_sample_tables
from tests.support.compare import assert_rows

JOBS = [
    audits.area_measure_totals,
    audits.flow_reconciliation,
    audits.heavy_work_blocks,
    audits.subtotal_audit,
    audits.unmatched_codes,
    audits.unmatched_group_codes,
    commuting.county_flow_matrix,
    commuting.place_inflow_outflow,
    commuting.top_work_tracts,
    deliveries.stream_hourly_arrivals,
    geography.district_job_totals,
    geography.geography_rollup,
    geography.industry_location_quotients,
    indexed_maps.build_zone_index,
    layer_exchange.export_spatial_layers,
    loads.file_catalog,
    loads.manifest_file_names,
    loads.missing_files,
    map_layers.block_cell_index,
    map_layers.groups_with_survey_counts,
    map_layers.layer_validation,
    map_layers.short_zone_keys,
    releases.latest_wac_release,
    releases.tag_untagged_rows,
    totals.stream_county_flows,
]


@also_on_sample_tables
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, world, job):
    expected_columns, expected_rows = world.by_sql(job)
    result_df = job(spark, world.folder)
    assert result_df.columns == expected_columns
    assert_rows(result_df, expected_rows, rel=0)
