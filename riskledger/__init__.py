"""riskledger: daily entity-state, activity, risk and API-stability reporting on Spark.

Raw JSON event feeds of a multi-tenant anti-fraud service are folded into
cumulative per-(tenant, identifier) state; exact distinct counts of active and
flagged devices, accounts, IPs and phones come out of that state per tenant
and overall; access logs become per-endpoint latency and timeout reports.
Everything is expressed with DataFrame operations so Catalyst plans it.
"""

from riskledger.config import DEFAULT, LEGACY, Settings

__all__ = ["DEFAULT", "LEGACY", "Settings"]
