"""Shop, product, supplier and customer analytics not covered by the published reports."""
