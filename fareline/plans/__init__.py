"""Batch jobs. Each takes a SparkSession and the input data directory, and returns its result.

Jobs that write tables also take an ``output_dir`` and return what they wrote. Data quality tiers:

* *raw* trips are all rows with a pickup in the job's year, including duplicates;
* *valid* trips are raw trips with correctly ordered timestamps and a positive distance and fare;
* *trusted* trips are valid trips within the outlier bounds and under the hard caps.
"""
