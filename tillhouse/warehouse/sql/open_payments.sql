SELECT * FROM snapshot_payments WHERE valid_to IS NULL
