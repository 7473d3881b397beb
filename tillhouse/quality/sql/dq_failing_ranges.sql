SELECT * FROM validity_ranges WHERE valid_from >= valid_to OR valid_to > next_start
