"""tieout: trade-migration reconciliation on Spark.

Checks that trades moved completely and accurately from a source system to a
target system: ids are translated through crosswalks, the two extracts are
matched, and every missing, duplicated, unmapped or mismatched trade becomes a
break in an exception register.  Reports, lifecycle tracking and sign-off
metrics are built from that register.  Everything is a DataFrame
transformation; only loads and sinks trigger Spark jobs.
"""

from tieout.config import ReconConfig, STANDARD, COMPACT

__all__ = ["ReconConfig", "STANDARD", "COMPACT"]
