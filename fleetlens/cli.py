"""Command line for the telemetry job, for ``spark-submit`` or ``python -m fleetlens``.

    python -m fleetlens batch  --source DIR --root DIR [--oem ford --oem porsche]
    python -m fleetlens stream --source DIR --root DIR [--continuous "1 minute"]

``--source`` holds ``<oem>_messages`` (Parquet broker records, a file or a
folder per OEM) and ``unit_factors``; ``--root`` is where tables and
checkpoints are stored (a shared folder on a cluster).
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

from fleetlens.mappings import DEFAULT_LENGTH_UNIT, DEFAULT_OEMS, DEFAULT_PRESSURE_UNIT, mapping_from_json
from fleetlens.plans.batch import TelemetryJob
from fleetlens.session import build_session
from fleetlens.sources.broker import (kafka_options_from_conf, messages_path, read_kafka_stream, read_topic,
                                      unit_factors_path)
from fleetlens.streaming.pipeline import TelemetryStream, keep_running

_BY_NAME = {m.name: m for m in DEFAULT_OEMS}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fleetlens", description=__doc__.splitlines()[0])
    p.add_argument("mode", choices=["batch", "stream"])
    p.add_argument("--source", required=True, help="folder of archived topics and unit_factors")
    p.add_argument("--root", required=True, help="folder for stored tables and checkpoints")
    p.add_argument("--oem", action="append", choices=sorted(_BY_NAME),
                   help="OEMs to process (default: all)")
    p.add_argument("--mapping", action="append", default=[], metavar="FILE",
                   help="JSON mapping of a further OEM, processed beside the others")
    p.add_argument("--length-unit", default=DEFAULT_LENGTH_UNIT)
    p.add_argument("--pressure-unit", default=DEFAULT_PRESSURE_UNIT)
    p.add_argument("--strict", action="store_true", help="fail on malformed payloads")
    p.add_argument("--continuous", metavar="INTERVAL",
                   help="keep the streams running with this trigger interval")
    p.add_argument("--live", action="store_true",
                   help="subscribe to each OEM's broker topic instead of reading its archive (see fleetlens.ingestion.* settings)")
    p.add_argument("--release", action="store_true",
                   help="after a finite stream run, emit pending tyre-join rows")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    oems = tuple(_BY_NAME[n] for n in (args.oem or _BY_NAME))
    oems += tuple(mapping_from_json(Path(f).read_text(encoding="utf-8")) for f in args.mapping)
    spark = build_session(app_name=f"fleetlens-{args.mode}")
    factors = spark.read.parquet(unit_factors_path(args.source))
    if args.mode == "batch":
        job = TelemetryJob(spark, args.root, oems=oems, length_unit=args.length_unit,
                           pressure_unit=args.pressure_unit, strict=args.strict)
        rows = job.run({m.name: read_topic(spark, messages_path(args.source, m.name))
                        for m in oems}, factors).count()
        if args.mapping:
            job.report_unmatched_paths()
        print(f"oem_metrics_standardised: {rows} rows under {args.root}")
        return 0
    live = {m.name: read_kafka_stream(spark, kafka_options_from_conf(spark, m)) for m in oems} if args.live else {}
    stream = TelemetryStream(spark, args.root, source_frames=live,
                             sources={m.name: messages_path(args.source, m.name) for m in oems},
                             unit_factors=factors, oems=oems, length_unit=args.length_unit,
                             pressure_unit=args.pressure_unit, strict=args.strict)
    if args.continuous:
        keep_running(stream.start({"processingTime": args.continuous}))
        return 0
    stream.run()
    if args.release:
        stream.release()
    rows = stream.table("oem_metrics_standardised").count()
    print(f"oem_metrics_standardised: {rows} rows under {args.root}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
