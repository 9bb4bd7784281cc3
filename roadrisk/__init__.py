"""roadrisk: regional road-accident risk analytics on Apache Spark.

Cleans delivered accident records, derives time features, aggregates per
county, joins adult population from age-band workbooks, computes accidents per
1,000 adults, fits a random-forest risk model and produces rankings,
data-quality tables and map-ready layers, all as DataFrame jobs.
"""

__version__ = "0.1.0"
