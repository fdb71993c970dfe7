"""The command line runs the batch and streaming jobs."""

from folders import data_dir
from fleetlens.cli import main
from fleetlens.plans import queries as q


def test_batch_and_stream_from_the_command_line(spark, scratch, capsys):
    folder = data_dir("sf0.001")
    assert main(["batch", "--source", folder, "--root", f"{scratch}/batch"]) == 0
    assert main(["stream", "--source", folder, "--root", f"{scratch}/stream", "--release",
                 "--oem", "ford"]) == 0
    out = capsys.readouterr().out.splitlines()
    expected = q.oem_metrics_standardised(spark, folder).count()
    assert out[0].startswith(f"oem_metrics_standardised: {expected} rows")
    assert out[1].startswith(f"oem_metrics_standardised: {q.ford_only_standardised(spark, folder).count()} rows")
