-- uses: build_mart
SELECT * FROM build_mart
