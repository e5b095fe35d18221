import os

import pytest

from dockpulse.__main__ import main, report_names


def test_lists_every_report():
    names = report_names()
    assert "runouts_by_station" in names and "top_page" in names and "_readings" not in names


def test_writes_a_report(spark, data_dir, scratch):
    out = os.path.join(scratch, "ranking")
    assert main(["runouts_by_station", os.path.join(data_dir, "sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["station", "runouts"] and written.count() > 0
    with pytest.raises(Exception):
        main(["runouts_by_station", os.path.join(data_dir, "sf0.001"), "--output", out])


def test_shows_a_report(spark, data_dir, capsys):
    assert main(["top_stations", os.path.join(data_dir, "sf0.001"), "--show", "3"]) == 0
    assert "runouts" in capsys.readouterr().out


def test_takes_report_parameters_and_text_folders(spark, data_dir, scratch, capsys):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w", encoding="utf-8") as out:  # made-up readings
        out.write("0;Pier;x;y;01-05-2017 08:00:00;0;9\n0;Pier;x;y;01-05-2017 08:20:00;0;9\nbad\n")
    job = ["runout_episode_job", f"{scratch}/in", "--text", "--station", "Pier"]
    assert main([*job, "--output", f"{scratch}/short"]) == 0
    assert main([*job, "--gap", "30", "--output", f"{scratch}/long"]) == 0
    assert spark.read.parquet(f"{scratch}/short").count() == 2 and spark.read.parquet(f"{scratch}/long").count() == 1
    with pytest.raises(Exception):
        main([*job, "--on-malformed", "fail"])
    assert main(["runout_ranking_job", f"{scratch}/in", "--text"]) == 0
    assert "stations with a run-out: 1" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["top_page", os.path.join(data_dir, "sf0.001"), "--gap", "3"])
