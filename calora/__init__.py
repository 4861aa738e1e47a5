"""Building-energy indicators on Spark.

The package turns a wide telemetry table of meter and room-sensor readings into
the indicators a housing portfolio reports: energy left in each biomass silo,
hours each dwelling spends outside its comfort limits, and monthly and annual
energy, cost and CO2 savings against a building-code baseline. Every operator is
a ``DataFrame -> DataFrame`` function built from Spark expressions, so one job
covers every building and Catalyst plans the work.

Start with :mod:`calora.jobs` (runnable jobs over a folder of tables), or
:mod:`calora.plans` for the indicators as DataFrame functions.
"""
