"""Jobs with Python functions run when only the driver can import the package."""

import os
import subprocess
import sys
import tempfile

from tests.helpers import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pitlane.session import build_session
from pitlane.plans import quality
spark = build_session(master="local[2]", shuffle_partitions=2,
                      conf={{"spark.checkpoint.dir": {scratch!r}}})
print("pairs", quality.duplicate_driver_candidates_job(spark, {source!r}).count())
spark.stop()
"""


def test_name_key_runs_without_package_on_workers():
    scratch = tempfile.mkdtemp(prefix="pitlane-workers-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    code = SCRIPT.format(repo=REPO, scratch=scratch, source=data_dir("odd"))
    done = subprocess.run(
        [sys.executable, "-c", code], cwd=scratch, env=env, capture_output=True, text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "pairs" in done.stdout
