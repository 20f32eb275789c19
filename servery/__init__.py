"""servery: Spark jobs for a restaurant loyalty scheme, a pizza delivery service
and a video subscription service.

Subpackages:

* `sources` - declared input schemas, readers and stored-table writers;
* `functions` - column expressions shared by the jobs;
* `operators` - reusable DataFrame-to-DataFrame operators;
* `plans` - the jobs, one module per business area;
* `streaming` - continuously maintained versions of operational results.
"""
