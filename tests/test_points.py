"""Monthly measuring-point lists: the newest one per folder, and versions over time."""

from __future__ import annotations

import datetime as dt

import pytest

from sensorlake.plans.realtime import load_points
from sensorlake.sources.points import newest_points, point_versions, read_point_lists

HEADER = "id;cod_cent;descripcion;tipo_elem;distrito;barrio;longitud;latitud\n"


def _lists(spark, lists: dict[str, str]):
    """Made-up lists for the test."""
    return read_point_lists(spark.createDataFrame([(p, t.encode()) for p, t in lists.items()], "path string, content binary"))


def test_newest_list_with_data_counts_per_folder(spark):
    lines = _lists(spark, {
        "a/pmed_2025-05.csv": HEADER + "1;007;Ayer;URB;1;B;2.0;44.0\n",
        "a/pmed_2025-06.csv": HEADER + "1;007;Hoy;URB;1.0;;x;44.5\n1;007;Hoy;URB;1.0;;x;44.5\n",
        "a/pmed_2025-07.csv": HEADER,
        "a/pmed_2025-13.csv": HEADER + "9;;;;;;;\n",
        "b/pmed_2024-01.csv": "latitud,id\n40.5,n/d\n"})
    rows = sorted(tuple(r) for r in newest_points(lines).collect() if r["id"])
    assert rows == [(1, "007", "Hoy", "URB", 1, None, None, 44.5)] * 2
    other = [tuple(r) for r in newest_points(lines).where("id IS NULL").collect()]
    assert other == [(None,) * 7 + (40.5,)]


def test_lists_without_data_keep_the_table(spark):
    load_points(spark, spark.createDataFrame([(1,)], "id bigint"), "puntos_prueba")
    with pytest.raises(ValueError):
        load_points(spark, newest_points(_lists(spark, {"a/pmed_2025-07.csv": HEADER})), "puntos_prueba")
    assert spark.table("puntos_prueba").count() == 1


def test_versions_end_on_changes_and_gaps(spark):
    def one(district, *others):
        return HEADER + "".join(f"{i};c;d;URB;{k};;1;2\n" for i, k in [(1, district), *others])

    lines = _lists(spark, {
        "a/pmed_2025-01.csv": one(1, (2, 5)), "a/pmed_2025-02.csv": one(1), "a/pmed_2025-05.csv": one(3, (2, 5)),
        "a/pmed_2025-06.csv": one(9, (1, 3), (2, 5)), "b/pmed_2025-06.csv": HEADER})
    day = lambda month: dt.date(2025, month, 1)
    assert sorted((r["id"], r["valid_from"], r["valid_to"], r["distrito"]) for r in point_versions(lines).collect()
                  ) == [(1, day(1), day(5), 1), (1, day(5), None, 3), (2, day(1), day(2), 5), (2, day(5), None, 5)]
