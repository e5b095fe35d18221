import os

import pytest

from dockpulse.streaming.__main__ import job_names, main

COMMON = ["--text", "--window", "1", "--slide", "1", "--show", "5"]


def _land(folder, name, station, second):
    path = os.path.join(folder, name)  # made-up readings
    with open(path, "w", encoding="utf-8") as out:
        out.write(f"0;{station};x;y;01-05-2017 08:00:00;0;9\n0;Oak Lane;x;y;01-05-2017 08:00:00;3;9\n")
    os.utime(path, (second, second))


def test_lists_every_job():
    assert {"runout_rankings", "top_page_per_batch", "load_readings"} <= set(job_names())
    assert "station_runouts" not in job_names() and "rankings_by_kind" not in job_names()


@pytest.mark.parametrize("wrong", [
    ["running_profile", "in", "out"],  # needs a station
    ["load_readings", "in", "out", "--window", "2"],
    ["event_time_rankings", "in", "out", "--slide", "2"],
    ["no_such_job", "in", "out"],
])
def test_refuses_wrong_options(wrong):
    with pytest.raises(SystemExit):
        main(wrong)
