"""Test importing tables with different column names for planning, using a column mapping."""

import json

import pytest
from dockhop.queries.loading import import_mapped_sources
from dockhop.sources.mapped import (
    ImportedSource,
    MappedSource,
    get_common_column_mapping,
    import_sources,
)
from dockhop.sources.tables import ParquetFolder
from tests import tables
from tests.compare import rows, run_reference_query


def test_import_profiles_every_mapped_column(spark, tmp_path):
    nan = float("nan")
    stations = [(1, "é", nan, 0.0)] * 2 + [
        (2, "e\u0301", None, -0.0),
        (3, "É", nan, None),
    ]
    column_stats = rows(
        import_mapped_sources(spark, tables.write(tmp_path, live_stations=stations))
    )
    assert (
        len(column_stats) == 21
        and ("trips", "fare", "fare_amount", 0, 0, 0) in column_stats
    )
    assert [row[1:] for row in column_stats if row[0] == "stations"] == [
        ("label", "label", 4, 0, 3),
        ("lat", "latitude", 4, 1, 1),
        ("lon", "longitude", 4, 1, 1),
        ("station_id", "bike_station_id", 4, 0, 3),
    ]


def test_invalid_mapping_fails_before_any_write(spark, odd_dir, tmp_path):
    invalid_mapping = {
        "station_id": "station_name",
        "lat": "north",
        "lon": "lon",
        "height": "lat",
    }
    sources = {
        "trips": MappedSource(
            f"{odd_dir}/taxi_trips.parquet", get_common_column_mapping("taxi_trips")
        ),
        "stations": MappedSource(f"{odd_dir}/stations.parquet", invalid_mapping),
    }
    error_pattern = "height is no common.*station_id needs bigint.*label is not mapped.*north.*missing"
    with pytest.raises(ValueError, match=error_pattern):
        import_sources(spark, sources, str(tmp_path))
    assert not list(tmp_path.iterdir())
