"""Old and new files of a quote store, rewritten into one clean store."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from quotelake import schemas
from quotelake.sources import quotes as qstore

UTC = dt.timezone.utc
DAY = dt.date(2026, 3, 2)


def made_up_rows(times, version):
    """Made-up quotes at the given nanoseconds since 1970."""
    n = len(times)
    stamps = pa.array(times, pa.int64()).cast(pa.timestamp("ns", tz="UTC"))
    table = pa.table({"symbol": ["A"] * n, "timestamp": stamps, "price": [1.5, float("nan"), 2.0][:n], "volume": pa.array([None] * n, pa.int64()),
                      "ingestion_date": [DAY] * n, "processed_at": stamps})
    return table if version is None else table.append_column("pipeline_version", pa.array([version] * n))


def contents(spark, path):
    return sorted(map(str, qstore.scan_quotes(spark, path).collect()))


def test_clean_store(spark, tmp_path):
    folder = tmp_path / "old" / "year=2026" / "month=03" / "day=02"
    folder.mkdir(parents=True)
    times = [-1, 5_999, 1_772_000_000_123_456_789]
    for name in ("a", "b"):  # the same rows in two files
        pq.write_table(made_up_rows(times, None), folder / f"{name}.parquet", version="2.6")
    micros = made_up_rows([5_000], "1.0.0")
    for i in (1, 5):
        micros = micros.set_column(i, micros.field(i).name, micros.column(i).cast(pa.timestamp("us", tz="UTC")))
    pq.write_table(micros, folder / "c.parquet")
    (folder / "broken.parquet").write_bytes(b"PAR1 cut off")
    before = {f.name: f.read_bytes() for f in folder.iterdir()}

    report = {r.path.rsplit("/", 1)[1]: r for r in qstore.clean_store(spark, str(tmp_path / "old"), str(tmp_path / "new")).collect()}
    assert {k: (r.rows, r.converted, r.error is None) for k, r in report.items()} == {
        "a.parquet": (3, True, True), "b.parquet": (3, True, True), "c.parquet": (1, False, True), "broken.parquet": (0, False, False)}
    assert {f.name: f.read_bytes() for f in folder.iterdir()} == before
    rows = qstore.scan_quotes(spark, str(tmp_path / "new"))
    assert rows.columns == [f.name for f in schemas.PROCESSED_QUOTE_STORE.fields] and {tuple(r)[-3:] for r in rows.collect()} == {("2026", "03", "02")}
    micros = sorted(r[0] for r in rows.selectExpr("unix_micros(timestamp)").collect())
    assert micros == [-1, 5, 5, 1_772_000_000_123_456]

    again = qstore.clean_store(spark, str(tmp_path / "new"), str(tmp_path / "newer")).collect()
    assert not any(r.converted or r.error for r in again)
    assert contents(spark, str(tmp_path / "newer")) == contents(spark, str(tmp_path / "new"))
