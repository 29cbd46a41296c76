"""The named jobs. Each is a function of ``(spark, root)`` returning a DataFrame; ``sql/``
holds, for jobs whose result can be stated in SQL, a statement of that result."""
