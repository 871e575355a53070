"""pennant: a PySpark scorecard engine.

Keeps dated metric tables current from a raw statistics feed, scores every
entity on normalized areas, compares it with the leaders and reports weak
metrics, advice and risk warnings -- all as DataFrame jobs.  Jobs live in
``pennant.plans``; building blocks in ``pennant.operators``.
"""

__version__ = "0.1.0"
