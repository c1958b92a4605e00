SELECT *, shipped - ordered AS difference FROM $line_quantities WHERE shipped <> ordered
