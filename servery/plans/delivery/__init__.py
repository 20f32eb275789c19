"""Pizza delivery jobs.

`cleaning` turns the raw order lines and courier records into typed tables;
`metrics`, `couriers`, `ingredients`, `pricing` and `reports` compute
results from them; `ratings` keeps one current courier rating per order.
"""
