"""Reusable DataFrame -> DataFrame building blocks of the reports.

* ``audience``     - distinct users per period with labelled totals (grouping sets).
* ``trends``       - change, trailing history, quartile bands and movement labels.
* ``taxonomy``     - the three-level content taxonomy.
* ``entitlements`` - subscriber user types from entitlement rows.
* ``attribution``  - session landing rows, refined channels and product clicks.
* ``kpis``         - monthly and fiscal KPI aggregates with year-to-date forms.
* ``scorecard``    - aligning KPIs and emitting scorecard scenarios.
* ``forecast``     - a trend and month-of-year model of monthly KPIs.
"""
