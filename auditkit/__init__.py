"""auditkit: PySpark operators for auditing staged billing uploads.

Staged upload lines carry their fields as JSON text. The operators turn them
into typed records, count duplicates, look records up in an updates feed and a
versioned beneficiary base, recompute amounts in exact decimals, reconcile them
with the declared ones and give each line a verdict. Everything is built from
DataFrame transformations and built-in column expressions, so Catalyst plans
the work and it runs the same on a laptop or a cluster.
"""

__version__ = "0.1.0"
