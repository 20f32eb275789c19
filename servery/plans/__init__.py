"""The jobs: each is a function from input DataFrames to a result DataFrame,
with a `run_<job>(spark, tables_dir)` that reads the inputs from a folder.

* `loyalty` - restaurant spend, visits, favourites, membership and points;
* `delivery` - pizza order cleaning, metrics, couriers, ingredients, pricing,
  ratings and reports;
* `subscriptions` - plan histories, churn, snapshots, cohorts, projections;
* `billing` - the recurring payment ledger and revenue from it;
* `models` - churn risk, rating prediction and hourly demand forecast.
"""
