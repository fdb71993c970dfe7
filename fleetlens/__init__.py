"""fleetlens: standardise connected-vehicle telemetry from many manufacturers on Spark.

Each manufacturer (OEM) publishes JSON messages on its own broker topic, in
its own shape.  A declarative :class:`~fleetlens.mappings.OemMapping` says
where each reading lives in that OEM's payload; the transforms in
:mod:`fleetlens.operators` decode the messages, extract one row per reading,
attach each wheel's pressure difference and target, union the OEMs and
convert values into common units.  Every transform is a plain
``DataFrame -> DataFrame`` function, so the same code runs in batch
(:mod:`fleetlens.plans`) and in Structured Streaming
(:mod:`fleetlens.streaming`).
"""

from fleetlens.mappings import DEFAULT_OEMS, FORD, PORSCHE, OemMapping

__all__ = ["DEFAULT_OEMS", "FORD", "PORSCHE", "OemMapping"]
