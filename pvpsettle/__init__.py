"""Payment-versus-payment settlement of FX trades on Spark.

Trade instructions become settlements with two payment legs. Each leg needs a
liquidity reservation receipt before any leg is paid, and a settlement
completes once every leg has a successful payment status report. The package
expresses this flow, its reports and its streaming form as DataFrame plans:

* ``sources``   -- declared schemas, feed readers and writers, landing jobs
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end batch jobs taking ``(spark, folder)``
* ``streaming`` -- Structured Streaming versions of the settlement
"""

__version__ = "0.1.0"
