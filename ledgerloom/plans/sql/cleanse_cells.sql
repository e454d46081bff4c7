SELECT * FROM snapshot_cells
