"""A dispatch task whose worker dies mid-partition is retried without resending journaled batches.

Runs Spark in a separate process whose master allows task retries, since the
shared test session fails a job on the first task failure.
"""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

SCRIPT = textwrap.dedent('''
    import os, sys, tempfile
    from pyspark.sql import SparkSession
    from billrun.operators.delivery import dispatch

    record, out = sys.argv[1], sys.argv[2]
    spark = (SparkSession.builder.master("local[2,4]")
             .config("spark.ui.enabled", "false").getOrCreate())
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="billrun-loss-"))
    # outbox rows made up for the test
    rows = [(f"m{i:03d}", "run-x", "raw", str(i), f"c{i}@example.com", "{}") for i in range(60)]
    outbox = spark.createDataFrame(
        rows, "message_id string, run_id string, channel string, cu_id string, recipient string, payload string")

    def factory():
        from pyspark import TaskContext

        class DyingSender:
            def __init__(self):
                self.ctx = TaskContext.get()
                self.count = 0

            def send(self, message):
                self.count += 1
                with open(os.path.join(record, f"sent-{os.getpid()}"), "a") as fh:
                    fh.write(message["message_id"] + "\\n")
                if self.ctx.partitionId() == 0 and self.ctx.attemptNumber() == 0 and self.count == 10:
                    os._exit(3)  # the worker dies in the middle of its third batch
                return 202

            def close(self):
                pass

        return DyingSender()

    result = dispatch(outbox, factory, 2, out, batch_rows=4).collect()
    print("OUTCOMES", len(result), len({r.message_id for r in result}))
''')


def test_worker_loss_resends_at_most_the_batch_in_flight():
    work = tempfile.mkdtemp(prefix="billrun-loss-")
    script = os.path.join(work, "run.py")
    with open(script, "w") as fh:
        fh.write(SCRIPT)
    record = os.path.join(work, "record")
    os.makedirs(record)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, script, record, os.path.join(work, "out")],
                          capture_output=True, text=True, timeout=600, env=env)
    assert done.returncode == 0, done.stderr[-3000:]
    line = [x for x in done.stdout.splitlines() if x.startswith("OUTCOMES")][0]
    assert line.split()[1:] == ["60", "60"]
    handed = []
    for name in os.listdir(record):
        with open(os.path.join(record, name)) as fh:
            handed += fh.read().split()
    repeats = len(handed) - len(set(handed))
    assert len(set(handed)) == 60
    assert 0 < repeats <= 4  # only the batch in flight when the worker died is handed over again
