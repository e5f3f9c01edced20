"""The job catalogue, its documentation and its oracle stay consistent."""

import re
from pathlib import Path

from hydroframe.jobs import JOBS
from hydroframe.plans.oracle import load_all

README = (Path(__file__).resolve().parents[1] / "README.md").read_text()


def test_every_job_is_documented():
    table = README.split("## Jobs", 1)[1].split("## Running", 1)[0]
    listed = set(re.findall(r"`(\w+)`", table))
    assert set(JOBS) <= listed, sorted(set(JOBS) - listed)
    for name, job in JOBS.items():
        assert job.__doc__, name


def test_every_oracle_names_a_job():
    assert set(load_all()) <= set(JOBS)
