"""A session without any settings of its own runs jobs that write."""

from __future__ import annotations

import os
import subprocess
import sys


def test_job_in_a_new_process_without_spark_settings(sf0001, scratch):
    code = ("import sys; from tempest.session import build_session; from tempest.plans import events; "
            "print('rows', events.class_distribution(build_session('local[2]'), sys.argv[1]).count())")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code, sf0001], capture_output=True, text=True, timeout=300,
                          env=os.environ | {"SPARK_CONF_DIR": scratch, "PYTHONPATH": root})
    assert "rows 5" in done.stdout, done.stderr[-2000:]
