"""The command line, run in-process on made-up inputs written by the test."""

import json
import os

from flowmetrics.__main__ import main
from flowmetrics.schemas import SALES_COLUMNS


def test_sales_publish_ingest_and_report(spark, tmp_path, capsys):
    export = tmp_path / "export.csv"
    export.write_text(
        ",".join(SALES_COLUMNS) + "\nT1,C1,Laptop,Computing,900.5,2,2024-02-29\nT2,C2,Mouse,,10,0,2024-03-01\n",
        encoding="utf-8",
    )
    lake = str(tmp_path / "lake")
    main(["sales", "--csv", str(export), "--root", lake])
    audit = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert audit == {"raw_count": 2, "clean_count": 1, "removed_count": 1}
    main(["publish", "--root", lake])
    assert os.path.isdir(os.path.join(lake, "serving", "category_revenue"))

    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.json").write_text(
        '{"user_id": 1, "product": "Mouse", "price": 75, "city": "Northport", "timestamp": "2024-03-01 08:00:00"}'
    )
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    main(["ingest", "purchases", "--landing", str(landing), "--sink", sink, "--checkpoint", ckpt, "--once"])
    out = str(tmp_path / "report")
    main(["report", "purchases", "--sink", sink, "--out", out])
    kpis = spark.read.parquet(os.path.join(out, "kpis")).collect()[0]
    assert (kpis.n_purchases, kpis.total_revenue, kpis.n_cities) == (1, 75.0, 1)
