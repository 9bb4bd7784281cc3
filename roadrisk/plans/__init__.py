"""Query plans: one function per report, each taking a SparkSession and the
folder of input tables and returning a lazy DataFrame; plus write jobs."""
