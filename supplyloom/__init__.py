"""Supply-chain KPIs, planning and data-quality jobs for a vehicle manufacturer, on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` the batch jobs and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
