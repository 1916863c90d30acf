"""On-chain program ids that decide how a transaction or account is read.

Every decoder that looks at program ids takes a :class:`Programs` value, so a
deployment on another cluster (devnet, a local validator, a replay with
re-keyed programs) only changes this one value.  Jobs that are not handed one
read it from the session (``spark.dexlake.program.<role>``), then from the
environment (``DEXLAKE_PROGRAM_<ROLE>``), and fall back to the mainnet ids.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Programs:
    """Base58 program ids of the three trading platforms and two token programs."""

    curve: str
    swap: str
    launchlab: str
    token: str
    token2022: str

    @classmethod
    def of(cls, spark, given: "Programs | None" = None) -> "Programs":
        """``given`` if set, else the ids configured for this session or process, else mainnet."""
        if given is not None:
            return given
        ids = {}
        for f in fields(cls):
            ids[f.name] = (
                spark.conf.get(f"spark.dexlake.program.{f.name}", None)
                or os.environ.get(f"DEXLAKE_PROGRAM_{f.name.upper()}")
                or getattr(MAINNET, f.name)
            )
        return cls(**ids)

    def as_conf(self) -> dict[str, str]:
        """Session settings that make :meth:`of` return these ids."""
        return {f"spark.dexlake.program.{f.name}": getattr(self, f.name) for f in fields(self)}

    def as_env(self) -> dict[str, str]:
        """Environment variables that make :meth:`of` return these ids."""
        return {f"DEXLAKE_PROGRAM_{f.name.upper()}": getattr(self, f.name) for f in fields(self)}

    @property
    def token_programs(self) -> tuple[str, str]:
        return (self.token, self.token2022)

    @property
    def platforms(self) -> list[tuple[str, str]]:
        """(platform name, program id) in the order curve, swap, launchlab."""
        return [
            ("PumpFun", self.curve),
            ("PumpSwap", self.swap),
            ("RaydiumLaunchLab", self.launchlab),
        ]


# Mainnet program ids: bonding-curve program, swap-pool program, launchlab
# program, SPL token program and token-2022 program.
MAINNET = Programs(
    curve="6EF8rrecthR5Dkzon8Nwu78hRvfCKubJ14M5uBEwF6P",
    swap="pAMMBay6oceH9fJKBRHGP5D4bD4sWpmSwMn52FMfXEA",
    launchlab="LanMV9sAd7wArD4vJFi2qDdfnVhFxYSUg6eADduJ3uj",
    token="TokenkegQfeZyiNwAJbNbGKPFXCWuBvf9Ss623VQ5DA",
    token2022="TokenzQdBNbLqP5VEhdkAS6EPFLC1PHnBqCXEpPxuEb",
)
