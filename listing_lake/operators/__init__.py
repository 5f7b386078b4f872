"""DataFrame-to-DataFrame transformations. They are independent of lake paths, though some use scratch space."""
