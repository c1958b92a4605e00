SELECT *, shipped - ordered AS difference FROM $product_quantities WHERE shipped <> ordered
