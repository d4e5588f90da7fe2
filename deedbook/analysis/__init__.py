"""Reports comparing price and volume trends in the community districts with those in other districts.

The register does not record who bought a home, so every finding is a correlation with the policy periods.
Unless documented otherwise, ``sales`` is the output of ``operators.enrichment.enrich``.
"""
