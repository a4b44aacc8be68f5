"""sabana: batch data preparation and warehouse analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators (cleaning, imputation,
enrichment, validation, dimensional modelling, profiling) and the jobs built
from them for four subject areas: national exam results, shop transactions,
job candidates and used-car listings.
"""

__version__ = "0.1.0"
