-- uses: current_versions_merge
FROM current_versions_merge
