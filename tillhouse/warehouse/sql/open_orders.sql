SELECT * FROM snapshot_orders WHERE valid_to IS NULL
