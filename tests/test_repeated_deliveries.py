"""Export files that arrive twice are ingested and quarantined once."""

from __future__ import annotations

import datetime as dt

from ledgerlens.session import work_folder
from ledgerlens.streaming.upserts import ingested, stream_export_file_ingest

HEADER = "Account Number,Trade Date,Settlement Date,Transaction Type,Symbol,Shares,Net Amount,\n"
# Made-up exports: a good one with one short record, one without a transaction table, and one more good one.
FILES = {
    "good.csv": HEADER + "1,2024-01-02,2024-01-04,Buy,AAA,5,-50,\n1,2024-01-03,\n",
    "bad.csv": "nothing here,\n",
    "next.csv": HEADER + "2,2024-01-02,2024-01-04,Buy,BBB,1,-9,\n",
}


def test_files_delivered_again_add_nothing(spark):
    folder, work = work_folder(spark, "deliveries"), work_folder(spark, "ingest")
    deliveries = [["good.csv", "bad.csv"], ["bad.csv", "good.csv"], ["next.csv", "bad.csv"]]
    for i, names in enumerate(deliveries):
        rows = [(name, dt.datetime(2024, 2, 1 + i), FILES[name]) for name in names]
        frame = spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, body string")
        frame.coalesce(1).write.parquet(f"{folder}/export_files-{i}.parquet")
        # Each call goes on with what has arrived since the last one.
        found = stream_export_file_ingest(spark, folder, work=work)
    assert sorted((r.source_file, r.symbol) for r in found.collect()) == [("good.csv", "AAA"), ("next.csv", "BBB")]
    assert [(r.source_file, r.reason) for r in ingested(spark, work, "quarantined_files").collect()] == [("bad.csv", "no_transaction_header")]
    assert [(r.source_file, r.row_seq) for r in ingested(spark, work, "quarantined_records").collect()] == [("good.csv", 3)]
