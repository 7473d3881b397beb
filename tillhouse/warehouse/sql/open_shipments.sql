SELECT * FROM snapshot_shipments WHERE valid_to IS NULL
