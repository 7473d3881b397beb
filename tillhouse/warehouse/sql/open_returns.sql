SELECT * FROM snapshot_returns WHERE valid_to IS NULL
