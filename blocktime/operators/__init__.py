"""DataFrame-to-DataFrame transformations. They do not reference tables by name or write to them."""
