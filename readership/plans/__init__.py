"""The reports. Each takes ``(spark, root, **params)`` and returns a DataFrame.

* ``weekly``      - weekly active users, change, trailing history, bands, traffic by channel.
* ``subscribers`` - subscriber counts, stored weekly history and trends, backfills, audits.
* ``referral``    - session landing, channel refinement, product clicks, referral reports.
* ``content``     - the content dimension and catalog audits.
* ``monthly``     - monthly, fiscal and daily KPI reports.
* ``scorecard``   - the monthly scorecard and the KPI forecast model.
* ``quality``     - data-quality audits, schema validation and the partitioned load.
"""
