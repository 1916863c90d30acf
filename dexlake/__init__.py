"""dexlake: DEX trade ingestion and analytics as Spark DataFrame jobs.

Raw transactions, account snapshots and broker messages are decoded into a
canonical trade table, priced with exact integer arithmetic, folded into
latest-state tables by keyed merges, and joined against token and pool
catalogues to resolve lookups.  Every operator is a ``DataFrame -> DataFrame``
function, so the same code runs in batch and inside Structured Streaming.
"""

from dexlake.programs import MAINNET, Programs

__all__ = ["MAINNET", "Programs"]
