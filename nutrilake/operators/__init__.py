"""DataFrame operators of the weekly nutrition job.

* ``contracts`` - input contracts, header checks and casts of uploaded text.
* ``cleaning``  - height imputation, defaults, repeat removal, macro repair, date parts.
* ``targets``   - basal rate and daily calorie target.
* ``reports``   - client-day and weekly totals, the weekly report, compliance summaries.
* ``quality``   - null profiles, ranges, audits, quarantines, duplicate and variant finders.
* ``insights``  - meal, weekday, hour and food breakdowns, top-k lists, consistency.
* ``sketches``  - HyperLogLog distinct counts, quantiles, frequent foods, samples.
* ``faults``    - repeatable nulls, perturbations and repeat submissions.
* ``serving``   - one client, one page, the stored summary, CSV export.
* ``models``    - Atwater factor fit, eating-pattern clusters, risk and status models.
"""
