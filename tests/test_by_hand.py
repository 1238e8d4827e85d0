"""Hand-computed expected results on a small synthetic dataset, for jobs that are otherwise checked against SQL."""

from datetime import datetime

import pytest

from halfmile.plans import audits, commuting, geography, loads, map_layers, releases
from halfmile.sources import layouts
from halfmile.streaming import deliveries, totals
from tests.support.awkward import make_delivery_rows, point, write_tables, zone
from tests.support.compare import assert_rows

# Blocks A and B share a tract and a place; C is in another county with no place; X has no valid shape or crosswalk row.
A = "030010001001000"
B = "030010001002000"
C = "030020002001000"
X = "130010001001000"
NEAR, FAR = A[:11], C[:11]
FLOWS = "xa_od_aux_JT03_2012.csv"
OTHER = "notes.txt"


def square(west, south, east, north):
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return zone([[{"x": x, "y": y} for x, y in corners]])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base_flow = {"year": 2013, "job_type": 0}
    base_count = {"year": 2013, "jt": 0, "seg": "S000"}
    shape = square(-118.01, 34.001, -117.999, 34.01)
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        census_blocks=[
            {"geoid10": A, "blk_geom": shape},
            {"geoid10": X, "blk_geom": shape | {"srid": 0}},
        ],
        block_groups=[
            {"geoid": A[:12], "vintage": 2013, "bg_geom": shape},
            {"geoid": B[:12], "vintage": 2010},
        ],
        site_points=[
            {"site_id": 1, "site_geom": point(0, 0)},
            {"site_id": 2, "site_geom": point(0, 0, x=0.0)},
        ],
        crosswalk=[
            {
                "tabblk2010": code,
                "st": 3,
                "cty": int(code[:5]),
                "trct": code[:11],
                "bgrp": code[:12],
                "stplc": place,
            }
            for code, place in ((A, 7), (B, 7), (C, 9999999))
        ],
        od_flows=[
            *[
                {
                    **base_flow,
                    "h_geocode": A,
                    "w_geocode": B,
                    "s000": 3,
                    "se01": 1,
                    "se02": 2,
                    "se03": 0,
                }
            ]
            * 2,
            {
                **base_flow,
                "h_geocode": A,
                "w_geocode": C,
                "s000": 2,
                "se01": 5,
                "se02": 0,
                "se03": 1,
            },
            {**base_flow, "h_geocode": X, "w_geocode": B, "s000": 4},
        ],
        rac_counts=[
            {**base_count, "h_geocode": A, "c000": 8},
            {"h_geocode": B, "c000": 1, "createdate": 5, "jt": 3},
        ],
        wac_counts=[
            {
                **base_count,
                "w_geocode": B,
                "c000": 4,
                "ce01": 1,
                "cns01": 3,
                "cns02": 1,
                "createdate": 1,
            },
            {**base_count, "w_geocode": B, "c000": 6, "createdate": 2},
            {
                **base_count,
                "w_geocode": C,
                "c000": 4,
                "ce01": 2,
                "cns01": 0,
                "cns02": 4,
            },
        ],
        acs_population=[
            {"acs_geoid": A[1:12], "pop_tot": population, "moe": 9}
            for population in (50, 60)
        ],
        decennial_population=[{"census_geoid": B[:12], "total_pop": 70}],
        delivery_lines=make_delivery_rows(5, FLOWS, "head", "1", "22")
        + make_delivery_rows(5, OTHER, "hi"),
        url_manifest=[
            {"line_no": 1, "line": ' "https://files.example/a.csv.gz"\tb/ '},
            {"line_no": 2, "line": ""},
        ],
    )


def case(job, expected_rows, where="true"):
    return pytest.param(job, where, expected_rows, id=job.__name__)


@pytest.mark.parametrize(
    ("job", "where", "rows"),
    [
        case(
            audits.area_measure_totals,
            [
                ("employees", 2013, 0, "S000", "c000", 14, 0),
                ("employees", 2013, 0, "S000", "ce01", 3, 1),
                ("residents", 2013, 0, "S000", "c000", 8, 0),
                ("residents", None, 3, None, "c000", 1, 0),
            ],
            where="total IS NOT NULL AND measure NOT LIKE 'cns%'",
        ),
        case(
            audits.flow_reconciliation,
            [("residents", X, 2013, 0, 4, 0, 4), ("employees", C, 2013, 0, 2, 4, -2)],
        ),
        case(audits.heavy_work_blocks, [(B, 3, 4), (C, 1, 4)]),
        case(
            audits.subtotal_audit,
            [
                ("od_flows", 2013, "se", 4, 1, 1, 4),
                ("od_flows", 2013, "sa", 4, 4, 0, 0),
            ],
            where="breakdown IN ('sa', 'se')",
        ),
        case(
            audits.unmatched_codes,
            [
                ("rac", B, False, True, 1),
                ("wac", B, False, True, 2),
                ("wac", C, False, True, 1),
                ("od_home", X, False, False, 1),
                ("od_work", B, False, True, 3),
                ("od_work", C, False, True, 1),
            ],
        ),
        case(
            audits.unmatched_group_codes,
            [
                ("acs_population", A[:12], "repeated", 2, 110),
                ("acs_workers", A[:12], "no_counts", 0, 0),
                ("decennial_population", B[:12], "no_shape", 1, 70),
            ],
        ),
        case(
            commuting.county_flow_matrix,
            [
                (2013, 0, 3001, 3001, 6, 2, 4, 0),
                (2013, 0, 3001, 3002, 2, 5, 0, 1),
                (2013, 0, None, 3001, 4, 0, 0, 0),
            ],
        ),
        case(
            totals.stream_county_flows,
            [
                (2013, 0, 3001, 3001, 1, 3),
                (2013, 0, 3001, 3002, 1, 2),
                (2013, 0, None, 3001, 1, 4),
            ],
        ),
        case(commuting.place_inflow_outflow, [(7, 2013, 6, 4, 2, 0.75)]),
        case(
            commuting.top_work_tracts,
            [(NEAR, 1, NEAR, 6, 0.75), (NEAR, 2, FAR, 2, 0.25)],
        ),
        case(
            deliveries.stream_hourly_arrivals,
            [
                (datetime(2016, 3, 9, 23), "od", 1, 0, 4),
                (datetime(2016, 3, 9, 23), "other", 1, 0, 2),
                (datetime(2016, 3, 10, 0), "od", 0, 2, 3),
            ],
        ),
        case(
            geography.district_job_totals,
            [
                ("stplc", 7, 2013, 10, 1, 0.1),
                ("stplc", 9999999, 2013, 4, 2, 0.5),
                ("zcta", None, 2013, 14, 3, 3 / 14),
            ],
            where="area_type IN ('stplc', 'zcta')",
        ),
        case(
            geography.geography_rollup,
            [
                ("group", A[:12], 2013, 8, 0),
                ("group", B[:12], 2013, 0, 10),
                ("group", C[:12], 2013, 0, 4),
                ("tract", NEAR, 2013, 8, 10),
                ("tract", FAR, 2013, 0, 4),
                ("county", "03001", 2013, 8, 10),
                ("county", "03002", 2013, 0, 4),
                ("state", "03", 2013, 8, 14),
                ("all", "all", 2013, 8, 14),
            ],
        ),
        case(
            geography.industry_location_quotients,
            [(NEAR, "cns01", 3, 2.0), (NEAR, "cns02", 1, 0.4), (FAR, "cns02", 4, 1.6)],
        ),
        case(
            loads.file_catalog,
            [
                (
                    5,
                    FLOWS,
                    "od",
                    "xa",
                    2012,
                    2,
                    None,
                    3,
                    2,
                    datetime(2016, 3, 10, 0, 10),
                ),
                (
                    5,
                    OTHER,
                    None,
                    None,
                    None,
                    None,
                    None,
                    None,
                    0,
                    datetime(2016, 3, 9, 23, 50),
                ),
            ],
        ),
        case(
            loads.manifest_file_names,
            [(1, 1, "https://files.example/a.csv.gz", "a.csv.gz"), (1, 2, "b/", "b")],
        ),
        case(
            loads.missing_files,
            [
                (5, f"xa_od_{part}_JT0{job_type}_2012.csv", "xa", "od", 2012)
                for part, job_types in (("main", "012345"), ("aux", "01245"))
                for job_type in job_types
            ],
        ),
        case(
            map_layers.block_cell_index,
            [(A, x, 2176, -118.01, 34.001, -117.999, 34.01) for x in (-7553, -7552)],
        ),
        case(
            map_layers.groups_with_survey_counts,
            [
                ("acs_population", A[:12], 2013, 50, 9, None, None),
                ("acs_population", A[:12], 2013, 60, 9, None, None),
                ("decennial_population", B[:12], 2010, 70, None, None, None),
            ],
        ),
        case(
            map_layers.layer_validation,
            [
                ("blocks", X, "srid"),
                ("groups_2010", B[:12], "null"),
                ("sites", "2", "coordinate"),
            ],
        ),
        case(
            map_layers.short_zone_keys,
            [
                ("blocks", A, "30010001001000", True, 2),
                ("blocks", X, "30010001001000", False, 2),
                ("groups_2013", A[:12], "30010001001", True, 1),
                ("groups_2010", B[:12], "30010001002", True, 1),
            ],
        ),
        case(
            releases.latest_wac_release,
            [(B, 2013, 0, "S000", 6, 2, 1), (C, 2013, 0, "S000", 4, None, 0)],
        ),
        case(
            releases.tag_untagged_rows,
            [(A, 8, None, 2013, 0, "S000"), (B, 1, 5, 2013, 0, "S000")],
        ),
    ],
)
def test_job_matches_hand_computed_result(spark, folder, job, where, rows):
    assert_rows(job(spark, folder).filter(where), rows)


# Ordered fields for each file family. '#n' marks an n-digit code and '$n' marks text of up to n characters.
WORKER_COUNTS = """c000 ca01 ca02 ca03 ce01 ce02 ce03 cns01 cns02 cns03 cns04 cns05 cns06 cns07 cns08 cns09 cns10
    cns11 cns12 cns13 cns14 cns15 cns16 cns17 cns18 cns19 cns20 cr01 cr02 cr03 cr04 cr05 cr07 ct01 ct02
    cd01 cd02 cd03 cd04 cs01 cs02"""
FIELDS = {
    "od": "h_geocode#15 w_geocode#15 s000 sa01 sa02 sa03 se01 se02 se03 si01 si02 si03 createdate",
    "rac": f"h_geocode#15 {WORKER_COUNTS} createdate",
    "wac": f"w_geocode#15 {WORKER_COUNTS} cfa01 cfa02 cfa03 cfa04 cfa05 cfs01 cfs02 cfs03 cfs04 cfs05 createdate",
    "xwalk": """tabblk2010#15 st stusps$2 stname$100 cty ctyname$100 trct#11 trctname$100 bgrp#12 bgrpname$100
        cbsa cbsaname$100 zcta zctaname$100 stplc stplcname$100 ctycsub$100 ctycsubname$100 stcd114 stcd114name$100
        stsldl stsldlname$100 stsldu stslduname$100 stschool stschoolname$100 stsecon stseconname$100
        trib$100 tribname$100 tsub tsubname$100 stanrc stanrcname$100 mil$100 milname$100 stwib stwibname$100
        createdate""",
    "acs_population": "acs_geoid#12 label$100 pop_tot moe",
    "acs_workers": "acs_geoid#12 label$100 worker_total imputed not_imputed",
    "decennial_population": "census_geoid#12 label$100 total_pop",
}


def test_layouts_match_published_fields():
    type_markers = {"integer": "", "code": "#", "text": "$"}
    declared_fields = {
        family.name: [
            f"{field.name}{type_markers[field.kind]}{field.limit or ''}"
            for field in family.fields
        ]
        for family in layouts.FAMILIES
    }
    assert declared_fields == {name: fields.split() for name, fields in FIELDS.items()}
