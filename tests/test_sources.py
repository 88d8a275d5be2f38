"""CSV deliveries, layers and exports, with made-up files."""

import csv
import datetime as dt
import glob
import io
import os

import pytest

from obralens.sources import layers

# Made-up deliveries: quoted commas and line breaks, doubled quotes, CRLF,
# a blank line, a short and a long record, and colliding header names.
BODY_A = ('" Codigo_Unico"," ""NOMBRE"" ",costo actualizado\r\n'
          '1,"OBRA, ""A""",10.5\r\n'
          '\r\n'
          '2,"linea\nnueva"\r\n'
          '3,x,7,extra\r\n')
BODY_B = 'Codigo Unico , codigo unico,Año Ejecución\n4,,2020\n'


def files(spark):
    return spark.createDataFrame([(1, "detalle", "a.csv", dt.datetime(2026, 1, 1), BODY_A),
                                  (2, "f12b", "b.csv", dt.datetime(2026, 1, 2), BODY_B),
                                  (3, "detalle", "a.csv", dt.datetime(2026, 1, 3), BODY_A)],
                                 "file_id long, feed string, file_name string, landed_at timestamp_ntz, body string")


def test_bronze_drops_resent_files_and_disambiguates(spark):
    from obralens.plans.bronze import tidy_records
    recs = tidy_records(files(spark))
    assert recs.where("file_id = 3").count() == 0
    names = {r.column_name for r in recs.where("file_id = 2").collect()}
    assert names == {"CODIGO_UNICO", "CODIGO_UNICO__2", "AÑO_EJECUCIÓN"}


def test_write_layer_replaces_and_read_layer_refuses_partial(spark, scratch):
    loc = os.path.join(scratch, "layer")
    layers.write_layer(spark.range(5), loc)
    layers.write_layer(spark.createDataFrame([("1.5",), ("x",)], "v string"), loc)
    back = layers.read_layer(spark, loc, ["v", "missing"])
    assert sorted(r.v for r in back.collect() if r.v is not None) == [1.5]
    assert back.count() == 2
    os.remove(os.path.join(loc, "_SUCCESS"))
    with pytest.raises(layers.IncompleteLayerError):
        layers.read_layer(spark, loc)
